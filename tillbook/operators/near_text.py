"""Find strings at edit distance 1 without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.membership import semi_join
from tillbook.runtime import materialize


def find_single_edit_pairs(
    df: DataFrame, text_col: str, blocking_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each unique pair ``text_a``, ``text_b`` of strings that differ by one code point.

    Two strings differ by a substitution if they are equal after deleting the same position from both,
    and by an insertion if deleting one position from one gives the other. Each string is therefore
    keyed by itself and by each of its single-deletion variants, and only strings that share a join key
    are compared. Both rows must also match on ``blocking_cols``.
    """
    no_deletion = 0
    delete_pos = F.col("cut")
    variant = F.when(delete_pos == no_deletion, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), delete_pos, 1)
    )
    deletions = df.select(
        *blocking_cols,
        text_col,
        F.explode(F.sequence(F.lit(no_deletion), F.length(text_col))).alias("cut")
    )
    keyed = deletions.withColumn("key", F.xxhash64(*blocking_cols, variant))
    # Nearly all keys are unique, so count the keys alone first and join only the strings with a shared key.
    shared_keys = materialize(keyed.groupBy("key").count().filter(F.col("count") > 1))
    candidates = semi_join(keyed, shared_keys, "key")
    left = candidates.withColumnsRenamed({text_col: "text_a", "cut": "cut_a"})
    right = candidates.withColumnsRenamed({text_col: "text_b", "cut": "cut_b"})
    is_substitution = (F.col("cut_a") == F.col("cut_b")) & (
        F.col("text_a") < F.col("text_b")
    )
    is_insertion = (F.col("cut_a") == no_deletion) & (F.col("cut_b") != no_deletion)
    # Force a sort-merge join: the optimizer underestimates the exploded row count and might broadcast.
    return (
        left.join(right.hint("merge"), ["key", *blocking_cols])
        .filter(
            (is_substitution | is_insertion)
            & (F.levenshtein("text_a", "text_b", 1) == 1)
        )
        .select(*blocking_cols, "text_a", "text_b")
        .distinct()
    )
