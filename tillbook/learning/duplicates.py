"""Entity resolution for customer accounts: link duplicates and build one golden record per person.

Candidate pairs share a normalised id, a name within one edit, or a subscriber number. They are compared
on those three fields, region and purchases. Match weights are learned from the data and reduced for
frequent names and numbers. Likely matches are linked, and each connected component of accounts is
treated as one person.
"""

from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import null_if_empty, strip_text, subscriber_number
from tillbook.learning.linkage import LinkageModel, Pattern, fit_linkage
from tillbook.operators.columns import union_all
from tillbook.operators.components import connected_components, with_component
from tillbook.operators.matching import has_mobile
from tillbook.operators.merging import get_arrival_columns
from tillbook.operators.near_text import find_single_edit_pairs
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.operators.skew import lookup, with_group_totals
from tillbook.runtime import create_small_dataframe, materialize

MATCH_THRESHOLD = 0.9
# Length of the MinHash signature of a buyer's SKUs; equal hashes indicate shared SKUs.
SIGNATURE_LENGTH = 24
# Training pairs each account with at most this many sampled accounts per block, so large blocks do not dominate.
MAX_UNSAMPLED_BLOCK_SIZE = 12

# A block is compared in tiles that have about this many accounts on either side.
_TILE_SIZE = 300
# One more LSH band than the hashes that can differ at high purchase overlap, so at least one band matches.
_NUM_BANDS = SIGNATURE_LENGTH // 2 + 1
# Purchase overlap is high if at least half the hashes match and they cover at least this many distinct SKUs.
_MIN_SHARED_SKUS = 3

# Field indices in an agreement pattern. The first three fields can identify a person.
_FIELD_COUNT = 6
_ID, _NAME, _MOBILE, _REGION, _SOME_PURCHASES, _MOST_PURCHASES = range(_FIELD_COUNT)
# A household shares a mobile and a region, so a link also requires agreement on id or name.
_LINKABLE_PATTERNS = [
    pattern
    for pattern in product((True, False, None), repeat=_FIELD_COUNT)
    if pattern[_ID] or pattern[_NAME]
]


def _profiles(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Normalise each account for comparison, and count the accounts sharing its name and its number."""
    min_hashes = [
        F.min_by(F.hash("sku_id"), F.hash(F.lit(seed), "sku_id"))
        for seed in range(SIGNATURE_LENGTH)
    ]
    purchases = lines.filter(has_mobile()).dropna(subset="sku_id")
    signatures = materialize(
        purchases.groupBy("mobile_number").agg(F.array(*min_hashes).alias("signature"))
    )
    surname_last = F.regexp_replace("customer_name", r"\A([^,]*),(.*)\z", "$2$1")
    profiles = lookup(
        customers, signatures, "mobile_number", "left", spread_by="customer_id"
    ).select(
        "customer_id",
        F.upper(strip_text(F.col("customer_id"))).alias("plain_id"),
        null_if_empty(
            F.regexp_replace(F.lower(surname_last), r"[^\p{L}\p{M}\p{N}]+", "")
        ).alias("name"),
        subscriber_number("mobile_number").alias("subscriber"),
        null_if_empty(F.col("region")).alias("region"),
        "signature",
    )
    with_name_counts = with_group_totals(
        profiles, ["name"], {"namesakes": F.count("*")}
    )
    return with_group_totals(
        with_name_counts, ["subscriber"], {"holders": F.count("*")}, keyed_like=profiles
    )


def _flag_name_variants(profiles: DataFrame, typo_pairs: DataFrame) -> DataFrame:
    """Add ``has_variant``: whether another name is one edit away from the account's name."""
    variants = typo_pairs.select(
        F.explode(F.array("text_a", "text_b")).alias("name"),
        F.lit(True).alias("has_variant"),
    )
    flagged = lookup(
        profiles, variants.distinct(), "name", "left", spread_by="customer_id"
    )
    return flagged.fillna({"has_variant": False})


def _assign_blocks(profiles: DataFrame, field_filters: dict[int, Column]) -> DataFrame:
    """Return one row per account (``one``) and blocking key, for every field whose filter the account passes.

    Region and purchase blocking keys include the name. Mobiles are blocked both with and without the name.
    Name and number blocks are skipped when they cannot produce a pair for the account.
    """
    name = F.col("name")
    empty = F.lit("")
    signature = F.col("signature")
    bands = (
        F.array(*(signature[i] for i in range(band, SIGNATURE_LENGTH, _NUM_BANDS)))
        for band in range(_NUM_BANDS)
    )
    blocks = [
        (_ID, empty, F.col("plain_id")),
        (_NAME, name, empty),
        (_REGION, name, F.col("region")),
    ]
    blocks += [(_MOBILE, name_key, F.col("subscriber")) for name_key in (empty, name)]
    blocks += [
        (_MOST_PURCHASES, name, F.when(signature.isNotNull(), band.cast("string")))
        for band in bands
    ]
    has_name_match = (F.col("namesakes") > 1) | F.col("has_variant")

    def can_form_pair(field: int, name_key: Column) -> Column:
        name_eligible = (name_key == "") | has_name_match
        return (
            name_eligible & (F.col("holders") > 1)
            if field == _MOBILE
            else name_eligible
        )

    memberships = (
        F.struct(
            F.when(
                can_form_pair(field, name_key) & field_filters.get(field, F.lit(True)),
                field,
            ).alias("field"),
            name_key.alias("name"),
            F.concat(F.lit(f"{rule_index} "), subkey).alias("rest"),
        )
        for rule_index, (field, name_key, subkey) in enumerate(blocks)
    )
    attributes_hash = F.xxhash64("name", "subscriber", "region").alias("details")
    account_id = F.col("customer_id").alias("one")
    return profiles.select(
        account_id, attributes_hash, "has_variant", F.inline(F.array(*memberships))
    ).dropna()


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.greatest("one", "other").alias("one"), F.least("one", "other").alias("other")
    )
    return ordered.filter(F.col("one") != F.col("other")).distinct()


def _sample_training_pairs(profiles: DataFrame, typo_pairs: DataFrame) -> DataFrame:
    """Return all pairs from small blocks and a sample from large ones, so the training set grows linearly."""
    members = materialize(_assign_blocks(profiles, {})).withColumn(
        "block", F.xxhash64("name", "rest")
    )
    sampled = top_k_per_group(
        members, ["block"], ["details", "one"], MAX_UNSAMPLED_BLOCK_SIZE
    )
    # Only sampled accounts that are joined across name variants need the unhashed blocking key.
    key_columns = (
        F.when(F.col("has_variant"), F.col(column)).alias(column)
        for column in ("name", "rest")
    )
    sampled = materialize(sampled.select("block", "one", *key_columns)).withColumn(
        "other", F.col("one")
    )
    within_block = lookup(
        members, sampled.select("block", "other"), "block", spread_by="one"
    )
    sampled_variants = sampled.filter(F.col("name") != "")
    across_variants = typo_pairs.join(
        sampled_variants.select(F.col("name").alias("text_a"), "rest", "one"), "text_a"
    ).join(
        sampled_variants.select(F.col("name").alias("text_b"), "rest", "other"),
        ["text_b", "rest"],
    )
    return _deduplicate_pairs(union_all([within_block, across_variants]))


def _generate_candidate_pairs(
    profiles: DataFrame,
    typo_pairs: DataFrame,
    model: LinkageModel,
    num_accounts: int,
    threshold: float,
) -> DataFrame:
    """Return candidate pairs (``one``, ``other``), including every pair that scores at least ``threshold``.

    Each agreement pattern has a blocking rule guaranteed to generate its pairs. An account is excluded from a
    block only if its name or number is so frequent that even the rule's best pattern misses the threshold. All
    pairs within a block are generated, as are those across corresponding blocks of names one edit apart.
    """
    best_odds = dict.fromkeys((_ID, _MOBILE, _MOST_PURCHASES, _REGION, _NAME), 0.0)
    for pattern in _LINKABLE_PATTERNS:
        field = next(field for field in best_odds if pattern[field])
        if not pattern[_MOBILE] or pattern[_SOME_PURCHASES:] == (None, None):
            best_odds[field] = max(best_odds[field], model.odds(pattern))

    def can_reach_threshold(field: int) -> Column:
        namesakes, holders = (
            F.greatest(F.col(column) - 2, F.lit(0))
            for column in ("namesakes", "holders")
        )
        other_counts = (namesakes, holders if field == _MOBILE else F.lit(0))
        return (
            _match_probability(
                model, num_accounts, F.lit(best_odds[field]), *other_counts
            )
            >= threshold
        )

    members = _assign_blocks(
        profiles,
        {field: can_reach_threshold(field) for field in best_odds if field != _ID},
    )
    members = members.filter((F.col("field") == _ID) | (F.col("name") != ""))
    has_variant = (F.col("has_variant") & (F.col("name") != "")).alias("has_variant")
    members = materialize(members.select("name", "rest", "one", has_variant))
    with_block_size = with_group_totals(
        members, ["name", "rest"], {"size": F.count("*")}
    ).filter("size > 1 OR has_variant")
    bucket = F.pmod(F.xxhash64("one"), F.ceil(F.col("size") / _TILE_SIZE)).alias("side")
    by_bucket = with_block_size.groupBy("name", "rest", bucket, "size", "has_variant")
    buckets = materialize(by_bucket.agg(F.collect_list("one").alias("accounts")))

    def build_join_sides(condition: str) -> list[DataFrame]:
        filtered = buckets.filter(condition).drop("size", "has_variant")
        return [
            filtered.toDF(
                f"text_{suffix}", "rest", f"side_{suffix}", f"accounts_{suffix}"
            )
            for suffix in "ab"
        ]

    left, right = build_join_sides("size > 1")
    within_block = (
        left.withColumn("text_b", F.col("text_a"))
        .join(right, ["text_b", "rest"])
        .filter("side_a <= side_b")
    )
    left, right = build_join_sides("has_variant")
    across_variants = typo_pairs.join(left, "text_a").join(right, ["text_b", "rest"])
    return _deduplicate_pairs(
        union_all([within_block, across_variants])
        .repartition(
            get_shuffle_partitions(profiles.sparkSession),
            "text_a",
            "text_b",
            "rest",
            "side_a",
            "side_b",
        )
        .select(F.explode("accounts_a").alias("one"), "accounts_b")
        .select("one", F.explode("accounts_b").alias("other"))
    )


def _sample_random_pairs(profiles: DataFrame, num_accounts: int) -> DataFrame:
    """Sample about one pseudo-random pair per account, to estimate chance agreement among non-matches."""
    id_hash = F.xxhash64("customer_id")
    window = Window.partitionBy(
        F.pmod(id_hash, F.lit(num_accounts // 100 + 1))
    ).orderBy(id_hash)
    previous_id = F.lag("customer_id").over(window)
    return profiles.select(
        F.col("customer_id").alias("one"), previous_id.alias("other")
    ).dropna()


def _compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each pair's agreement ``pattern``: id, name, mobile, region, any purchase overlap and high overlap.

    ``other_namesakes`` and ``other_holders`` count the other accounts with the pair's matching name and number.
    """
    joined = pairs
    for side, alias, other_side in (("one", "a", "other"), ("other", "b", "one")):
        profile = profiles.select(
            F.col("customer_id").alias(side), F.struct("*").alias(alias)
        )
        joined = lookup(joined, profile, side, spread_by=other_side, keyed_like=pairs)
    a, b = F.col("a"), F.col("b")
    same_name = F.when(
        a["name"].isNotNull() & b["name"].isNotNull(),
        F.levenshtein(a["name"], b["name"], 1) >= 0,
    )
    same_mobile = a["subscriber"] == b["subscriber"]
    # Purchases are keyed by mobile, so they add no evidence when the mobiles match.
    shared_hashes = F.array_compact(
        F.zip_with(a["signature"], b["signature"], lambda x, y: F.when(x == y, x))
    )
    has_overlap = F.when(
        ~same_mobile & shared_hashes.isNotNull(), F.size(shared_hashes) > 0
    )
    has_high_overlap = (2 * F.size(shared_hashes) >= SIGNATURE_LENGTH) & (
        F.size(F.array_distinct(shared_hashes)) >= _MIN_SHARED_SKUS
    )
    purchase_agreements = (has_overlap, F.when(has_overlap, has_high_overlap))
    agreements = (
        a["plain_id"] == b["plain_id"],
        same_name,
        same_mobile,
        a["region"] == b["region"],
        *purchase_agreements,
    )
    name_count = F.when(a["name"] == b["name"], a["namesakes"]).otherwise(
        a["namesakes"] + b["namesakes"]
    )
    return joined.select(
        *pairs.columns,
        F.array(*agreements).alias("pattern"),
        F.when(same_name, name_count - 2).otherwise(0).alias("other_namesakes"),
        F.when(same_mobile, a["holders"] - 2).otherwise(0).alias("other_holders"),
    )


def _estimate_pattern_counts(
    comparisons: DataFrame, num_accounts: int
) -> dict[Pattern, float]:
    """Estimate pattern counts over all pairs, scaling up the random sample to represent non-candidates."""
    candidate_counts = Counter()
    random_counts = Counter()
    for is_candidate, pattern, count in (
        comparisons.groupBy("is_candidate", "pattern").count().collect()
    ):
        if is_candidate:
            candidate_counts[tuple(pattern)] = count
        elif not any(pattern[:_REGION]):
            random_counts[tuple(pattern)] = count
    scale = (num_accounts * (num_accounts - 1) / 2 - candidate_counts.total()) / max(
        random_counts.total(), 1
    )
    return {pattern: count * scale for pattern, count in random_counts.items()} | dict(
        candidate_counts
    )


def _train_linkage_model(
    profiles: DataFrame, typo_pairs: DataFrame, num_accounts: int
) -> LinkageModel:
    """Fit the linkage model on sampled candidate pairs and random pairs."""
    sample = materialize(
        _sample_training_pairs(profiles, typo_pairs)
        .withColumn("is_candidate", F.lit(True))
        .unionByName(
            _sample_random_pairs(profiles, num_accounts).withColumn(
                "is_candidate", F.lit(False)
            )
        )
    )
    pattern_counts = _estimate_pattern_counts(
        _compare_pairs(sample, profiles), num_accounts
    )
    initial_probs = {
        pattern: 1.0 for pattern in pattern_counts if pattern[:_REGION].count(True) > 1
    }
    return fit_linkage(pattern_counts, initial_probs, _FIELD_COUNT)


def _match_probability(
    model: LinkageModel,
    num_accounts: int,
    odds: Column,
    namesakes: Column,
    holders: Column,
) -> Column:
    """Convert pattern odds to a match probability, adjusted for how many other accounts share the name and number."""

    def frequency_ratio(field: int, other_count: Column) -> Column:
        """Return how many times more likely than average a non-matching account is to have this value."""
        return 1 + other_count / (
            max(num_accounts, 1) * model.strangers.agreement_rates[field]
        )

    odds = odds / frequency_ratio(_NAME, namesakes) / frequency_ratio(_MOBILE, holders)
    return odds / (1 + odds)


def _score_pairs(
    comparisons: DataFrame, model: LinkageModel, num_accounts: int
) -> DataFrame:
    """Keep the pairs with a linkable pattern and add their match ``probability``."""
    odds_rows = [(list(pattern), model.odds(pattern)) for pattern in _LINKABLE_PATTERNS]
    pattern_odds = create_small_dataframe(
        comparisons.sparkSession, odds_rows, "pattern array<boolean>, odds double"
    )
    probability = _match_probability(
        model, num_accounts, *map(F.col, ("odds", "other_namesakes", "other_holders"))
    )
    return comparisons.join(pattern_odds, "pattern").withColumn(
        "probability", probability
    )


def link_accounts(
    customers: DataFrame, lines: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Add ``person_id``: the smallest id among a person's accounts, preferring ids that are already normalised."""
    profiles = materialize(_profiles(customers, lines))
    num_accounts = profiles.count()
    typo_pairs = materialize(
        find_single_edit_pairs(profiles.select("name").dropna().distinct(), "name")
    )
    profiles = materialize(_flag_name_variants(profiles, typo_pairs))
    model = _train_linkage_model(profiles, typo_pairs, num_accounts)
    pairs = materialize(
        _generate_candidate_pairs(profiles, typo_pairs, model, num_accounts, threshold)
    )
    scored = _score_pairs(_compare_pairs(pairs, profiles), model, num_accounts)
    links = materialize(
        scored.filter(F.col("probability") >= threshold).select("one", "other")
    )
    grouped = with_component(
        customers, "customer_id", connected_components(links, "one", "other"), "group"
    )
    is_unnormalized = F.col("customer_id") != F.upper(strip_text(F.col("customer_id")))
    with_canonical_id = with_group_totals(
        grouped, ["group"], {"kept": F.min(F.struct(is_unnormalized, "customer_id"))}
    )
    return with_canonical_id.select(
        *customers.columns, F.col("kept.customer_id").alias("person_id")
    )


def build_golden_records(linked_accounts: DataFrame) -> DataFrame:
    """Return one record per person, with the canonical id and the latest non-empty value of each attribute."""
    arrival_columns = [
        name
        for name in get_arrival_columns(linked_accounts)
        if name in linked_accounts.columns
    ]
    precedence = F.struct(
        *arrival_columns, F.col("customer_id") == F.col("person_id"), "customer_id"
    )
    latest_values = [
        F.max_by(name, F.when(F.col(name) != "", precedence)).alias(name)
        for name in ("customer_name", "mobile_number", "region")
    ]
    people = linked_accounts.groupBy("person_id").agg(
        *latest_values, F.count("*").alias("account_count")
    )
    return people.withColumnRenamed("person_id", "customer_id")
