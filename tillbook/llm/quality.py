"""Quality filters based on repetition counts and distance from per-language reference distributions.

Each document gets two histograms: one of character classes and one of its language's most common words.
Both are compared with the language's reference by Jensen-Shannon distance, which ranges from 0 to 1.
Menus, all-caps text and symbol noise are far from prose in at least one of them.

Only built-in functions are used. Fitting the references shuffles word counts. The reference table has one
row per language, and scoring needs no shuffle as long as Spark can broadcast it.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    evaluate_once,
    restore_input_columns,
    pack_input_columns,
    text_or_empty,
    with_document,
    split_words,
)
from tillbook.operators.skew import join_null_safe
from tillbook.runtime import create_small_dataframe, materialize, materialize_steps

_SYMBOLS = "[#*$%&|<>]"
# Lowercase and caseless letters.
_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
# Uppercase letters, digits and sentence punctuation. All remaining characters form a separate class.
_SPECIAL_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}¿、。，]""",
)
# A text that repeats each word ten times on average is not representative of its language.
_MIN_DISTINCT_RATIO = 0.1
# Prime multipliers small enough to combine 32-bit hashes without overflow.
_HASH_FACTORS = (402_653_189, 201_326_611)
_REFERENCE_SCHEMA = "lang string, char_shares array<double>, common_words array<string>, word_shares array<double>"


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and common words. The last word bin covers all other words."""

    lang: str | None
    char_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    A histogram is checked only if the text has at least ``min_chars_judged`` characters or
    ``min_words_judged`` words, respectively. Its limit is relaxed by ``noise_allowance`` times the
    divergence expected from sampling noise at that length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars_judged: int = 200
    min_words_judged: int = 100
    noise_allowance: float = 3.0


def _count_char_classes(text: Column) -> Column:
    """Count plain letters, whitespace, each special character class and all other characters."""

    def strip_and_count(remaining: Column, classes: Sequence[str]) -> Column:
        """Remove and count each class in order. The last count covers unmatched characters."""
        if not classes:
            return F.array(F.length(remaining))
        stripped = F.regexp_replace(remaining, f"{classes[0]}+", "")
        return evaluate_once(
            stripped,
            lambda rest: F.array_prepend(
                strip_and_count(rest, classes[1:]), F.length(remaining) - F.length(rest)
            ),
        )

    def merge_ascii_counts(counts: Column) -> Column:
        n_spaces = _count_occurrences(text, F.lit(" "))
        plain_counts = F.array(counts[0] - n_spaces + counts[1], n_spaces + counts[2])
        return F.concat(
            plain_counts, F.slice(counts, 4, len(_SPECIAL_CHAR_CLASSES) + 1)
        )

    # Unicode classes are slow to match, so first strip ASCII lowercase letters and spaces, which make up most prose.
    return evaluate_once(
        strip_and_count(
            text,
            [f"[{ascii_lowercase} ]", _PLAIN_LETTERS, r"\s", *_SPECIAL_CHAR_CLASSES],
        ),
        merge_ascii_counts,
    )


def _count_occurrences(text: Column, substring: Column) -> Column:
    return (
        (F.octet_length(text) - F.octet_length(F.replace(text, substring)))
        / F.octet_length(substring)
    ).cast("int")


def _join_padded_words(words: Column) -> Column:
    """Concatenate words, padding each with its own leading and trailing space."""
    return F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))


def _count_common_words(
    padded_text: Column, n_words: Column, common_words: Column
) -> Column:
    """Return the count of each common word, followed by the total for all other words."""
    common_counts = F.transform(
        common_words,
        lambda word: _count_occurrences(padded_text, _join_padded_words(F.array(word))),
    )
    return evaluate_once(
        common_counts,
        lambda counts: F.array_append(counts, n_words - _array_sum(counts).cast("int")),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the base-2 distance between a histogram and a reference distribution, or null for an empty histogram."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(observed: Column) -> Column:
        divergence = _array_sum(
            F.zip_with(
                observed, shares, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
            )
        )
        return F.sqrt(F.greatest(divergence, F.lit(0.0)))

    def normalize_and_compare(histogram: Column) -> Column:
        return evaluate_once(
            _array_sum(histogram),
            lambda total: F.when(
                total > 0, compute_distance(F.transform(histogram, lambda n: n / total))
            ),
        )

    return evaluate_once(counts, normalize_and_compare)


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return evaluate_once(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _build_trigram_keys(word_hashes: Column) -> Column:
    """Return sorted trigram keys, with the hash in the high 32 bits and the position in the low 32 bits."""

    def build_key(last_hash: Column, pos: Column) -> Column:
        trigram_hash = (
            word_hashes[pos] * _HASH_FACTORS[0]
            + word_hashes[pos + 1] * _HASH_FACTORS[1]
            + last_hash
        )
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(F.shiftleft(trigram_hash, 32).bitwiseOR(pos), F.lit(0))

    return F.sort_array(
        F.transform(F.slice(word_hashes, 3, F.size(word_hashes)), build_key)
    )


def _pair_matching_trigrams(keys: Column) -> Column:
    """Return position pairs for adjacent keys with equal hashes, chaining all trigrams that share a hash."""

    def pair_if_matching(key: Column, next_key: Column) -> Column:
        positions = (k.bitwiseAND(2**32 - 1).cast("int") for k in (key, next_key))
        return F.when(
            F.shiftright(key.bitwiseXOR(next_key), 32) == 0, F.array(*positions)
        )

    return F.array_compact(
        F.zip_with(keys, F.slice(keys, 2, F.size(keys)), pair_if_matching)
    )


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams with equal hashes are compared word by word. On a hash collision, all candidates are sorted by their words.
    """

    def get_trigram(pos: Column) -> Column:
        return F.array(words[pos], words[pos + 1], words[pos + 2])

    def find_exact_duplicates(sorted_trigrams: Column) -> Column:
        def has_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["words"].isin(
                F.get(sorted_trigrams, index - 1)["words"],
                F.get(sorted_trigrams, index + 1)["words"],
            )

        return F.filter(sorted_trigrams, has_duplicate)["at"]

    def find_repeated_positions(pairs: Column) -> Column:
        candidates = F.array_distinct(F.flatten(pairs))
        sorted_trigrams = F.sort_array(
            F.transform(
                candidates,
                lambda pos: F.struct(get_trigram(pos).alias("words"), pos.alias("at")),
            )
        )
        all_equal = F.forall(
            pairs, lambda pair: get_trigram(pair[0]) == get_trigram(pair[1])
        )
        return F.when(all_equal, candidates).otherwise(
            evaluate_once(sorted_trigrams, find_exact_duplicates)
        )

    covered_positions = F.transform(
        evaluate_once(_pair_matching_trigrams(keys), find_repeated_positions),
        lambda pos: F.array(pos, pos + 1, pos + 2),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _get_language_column(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown, so filters do not recompute it."""
    return F.explode(F.array(value))


def _normalize_counts(counts: Column) -> Column:
    return evaluate_once(
        F.greatest(_array_sum(counts), F.lit(1.0)),
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _fit_char_distributions(texts: DataFrame) -> DataFrame:
    """Compute the median share of each character class per language."""
    counts = texts.filter(F.col("text") != "").select(
        "lang", _pushdown_barrier(_count_char_classes(F.col("text"))).alias("counts")
    )
    # Round to thousandths to bound the aggregation state of the exact median.
    shares = [
        F.round(1000.0 * F.col("counts")[i] / _array_sum(F.col("counts")))
        for i in range(len(_SPECIAL_CHAR_CLASSES) + 3)
    ]
    language_stats = counts.groupBy("lang").agg(
        F.array(*map(F.median, shares)).alias("medians")
    )
    return language_stats.select(
        "lang", _normalize_counts(F.col("medians")).alias("char_shares")
    )


def _count_word_usage(texts: DataFrame, min_words: int) -> DataFrame:
    words = F.col("words")
    meets_distinct_ratio = F.size(
        F.array_distinct(words)
    ) >= _MIN_DISTINCT_RATIO * F.size(words)
    return (
        texts.select(
            "lang", _pushdown_barrier(split_words(F.col("text"))).alias("words")
        )
        .filter((F.size(words) >= min_words) & meets_distinct_ratio)
        .select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("uses"))
    )


def _fit_word_distributions(word_counts: DataFrame, top_k: int) -> DataFrame:
    """Return each language's ``top_k`` most frequent words and their shares, with a final bin for all other words."""
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    top_words = (
        word_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "uses"))).alias(
                "common"
            )
        )
    )
    totals = word_counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    words, counts = (
        F.coalesce(F.col("common")[field], F.array()) for field in ("word", "uses")
    )
    shares = _normalize_counts(
        F.concat(counts, F.array(F.col("total") - _array_sum(counts)))
    )
    language_stats = join_null_safe(totals, top_words, ["lang"], "left")
    return language_stats.select(
        "lang", words.alias("common_words"), shares.alias("word_shares")
    )


def fit_references(
    docs: DataFrame, common_words: int = 20, min_words: int = 50
) -> DataFrame:
    """Fit references on the whole corpus, returning one row of ``LanguageReference`` fields per ``lang``.

    For robustness to low-quality text, character shares are medians across documents, and word counts
    exclude short or repetitive texts. Languages with no qualifying text are omitted.
    """
    texts = docs.select(
        _get_language_column(docs).alias("lang"), text_or_empty().alias("text")
    )

    def build_references() -> DataFrame:
        word_distributions = _fit_word_distributions(
            materialize(_count_word_usage(texts, min_words)), common_words
        )
        return join_null_safe(
            _fit_char_distributions(texts), word_distributions, ["lang"]
        )

    return materialize_steps(docs.sparkSession, build_references)


def _with_references(rows: DataFrame, references: DataFrame) -> DataFrame:
    """Add ``known``: the references for the row's ``lang`` (all if none match) and their max word length in bytes."""
    reference = F.struct("lang", "char_shares", "common_words", "word_shares")
    max_word_bytes = F.max(
        F.array_max(F.transform("common_words", lambda word: F.octet_length(word)))
    )
    candidates = F.struct(
        F.collect_list(reference).alias("references"), max_word_bytes.alias("longest")
    )
    by_language = (
        references.dropna(subset="lang").groupBy("lang").agg(candidates.alias("own"))
    )
    lookup = materialize(
        by_language.agg(
            F.map_from_entries(F.collect_list(F.struct("lang", "own"))).alias("own")
        )
    )
    fallback = materialize(references.agg(candidates.alias("every")))
    return rows.withColumn(
        "known",
        F.coalesce(F.try_element_at(lookup.scalar(), F.col("lang")), fallback.scalar()),
    )


def _nearest_reference_distances(
    candidates: Column, words: Column, char_counts: Column
) -> Column:
    """Return the distances to the candidate reference with the closest word distribution."""

    def compute_distances(padded_text: Column, reference: Column) -> Column:
        word_counts = _count_common_words(
            padded_text, F.size(words), reference["common_words"]
        )
        return F.struct(
            jensen_shannon_distance(word_counts, reference["word_shares"]).alias(
                "word_distance"
            ),
            jensen_shannon_distance(char_counts, reference["char_shares"]).alias(
                "char_distance"
            ),
            reference["lang"].alias("reference_lang"),
            F.size(reference["word_shares"]).alias("word_bins"),
            F.size(reference["char_shares"]).alias("char_bins"),
        )

    def find_nearest(padded_text: Column) -> Column:
        return F.array_min(
            F.transform(
                candidates["references"],
                lambda reference: compute_distances(padded_text, reference),
            )
        )

    return evaluate_once(
        _join_padded_words(
            F.filter(words, lambda word: F.octet_length(word) <= candidates["longest"])
        ),
        find_nearest,
    )


def _rejection_reason(rules: QualityRules) -> Column:
    def exceeds_distance(
        kind: str, length: Column, min_length: int, max_distance: float
    ) -> Column:
        # A sample of size n from a distribution with b bins has an expected divergence of (b - 1) / (8 n ln 2).
        noise = F.try_divide(F.col(f"{kind}_bins") - 1, 8 * F.ln(F.lit(2.0)) * length)
        return (length >= min_length) & (
            F.col(f"{kind}_distance") ** 2
            > max_distance**2 + rules.noise_allowance * noise
        )

    n_words = F.col("n_words")
    return (
        F.when(n_words < rules.min_words, "too_short")
        .when(
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words,
            "repetitive",
        )
        .when(
            exceeds_distance(
                "char", F.col("length"), rules.min_chars_judged, rules.max_char_distance
            ),
            "unusual_characters",
        )
        .when(
            exceeds_distance(
                "word", n_words, rules.min_words_judged, rules.max_word_distance
            ),
            "unusual_words",
        )
    )


def with_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Score each document against the quality rules. If ``references`` is omitted, fit them on ``docs``.

    Adds the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``;
    ``base_failed`` for a text that is too short or repetitive; ``kept``; the first rejection ``reason``;
    and ``char_distance`` and ``word_distance`` to the reference for ``reference_lang``.

    Null or empty texts have zero counts and null distances, and are rejected as too short. If ``lang``
    is null, missing or has no reference, the nearest reference is used; with no references at all, only
    the count-based rules apply. Ties between words or languages are broken by ascending sort order. Each
    row is scored independently and without truncation, regardless of its id. Other columns pass through
    unless an output column has the same name.
    """
    if references is None:
        references = fit_references(docs, min_words=rules.min_words)
    elif not isinstance(references, DataFrame):
        references = create_small_dataframe(
            docs.sparkSession, list(map(astuple, references)), _REFERENCE_SCHEMA
        )
    text, words = F.col("text"), F.col("words")
    rows = _with_references(
        pack_input_columns(docs, text=text_or_empty(), lang=_get_language_column(docs)),
        references,
    )
    rows = rows.withColumn("words", _pushdown_barrier(split_words(text)))

    def compute_metrics(char_counts: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - char_counts[1],
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words, F.col("keys")),
            "length": F.length(text),
        }
        nearest = _nearest_reference_distances(F.col("known"), words, char_counts)
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            nearest.alias("nearest"),
        )

    reason = F.col("reason")
    scored = (
        rows.withColumn(
            "word_hashes", F.transform(words, lambda word: F.crc32(word.cast("binary")))
        )
        .withColumn("keys", _build_trigram_keys(F.col("word_hashes")))
        .select(
            "row",
            F.inline(F.transform(F.array(_count_char_classes(text)), compute_metrics)),
        )
        .select("*", "nearest.*")
        .withColumn("reason", _rejection_reason(rules))
        .withColumns(
            {
                "base_failed": reason.isNotNull()
                & reason.isin("too_short", "repetitive"),
                "kept": reason.isNull(),
            }
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return restore_input_columns(
        scored,
        *count_columns,
        "base_failed",
        "kept",
        "reason",
        "reference_lang",
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass the ``with_quality`` checks, unchanged."""
    return (
        with_quality(with_document(docs), references, rules)
        .filter("kept")
        .select("document.*")
    )
