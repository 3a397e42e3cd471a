"""Train/test splits, samples and cross-validation folds, all without a shuffle.

The hash-based variants assign rows by key, so they are stable across file layouts and appends, and
they keep duplicate rows together. The random variants need no key. With ``row_random_sql`` they are
reproducible on the same files; without it they are reproducible only if the partitioning is also
the same.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigsieve.defaults import SEED, TRAIN_PERCENT
from sigsieve.functions.hashing import hash_bucket, key_hash
from sigsieve.functions.sql import double, quote, quote_all

SPLITS = ("train", "test")


def ensure_key(df: DataFrame, key: str | None) -> tuple[DataFrame, str]:
    """Return the DataFrame and its key column name, adding a content hash if no key is given."""
    if key is not None:
        return df, key
    return df.selectExpr("*", "xxhash64(*) AS content_hash"), "content_hash"


def split_by_key(
    df: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add the key's hash ``bucket`` (0 to 99) and the resulting ``side`` (train or test)."""
    bucketed_df = df.selectExpr(
        "*", f"{hash_bucket(quote(key), f'{seed}-', 100)} AS bucket"
    )
    return bucketed_df.selectExpr(
        "*", f"if(bucket < {train_percent}, 'train', 'test') AS side"
    )


def row_random_sql(columns: Sequence[str], seed: int = SEED) -> str:
    """Build SQL for a pseudorandom number in [0, 1) for each row of a Parquet dataset.

    The hash covers the columns, row index and file size, so duplicates are sampled independently.
    """
    metadata_cols = "_metadata.row_index", "_metadata.file_size"
    hash_expr = (
        f"xxhash64({', '.join([f'{seed}L', *quote_all(columns), *metadata_cols])})"
    )
    return f"(shiftrightunsigned({hash_expr}, 11) * {double(2**-53)})"


def split_at_random(
    df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    random_expr: str = f"rand({SEED})",
) -> DataFrame:
    """Add a random ``side`` (train or test), assigned independently for each row."""
    train_fraction = double(train_percent / 100)
    return df.selectExpr(
        "*", f"if({random_expr} < {train_fraction}, 'train', 'test') AS side"
    )


def assign_splits(
    df: DataFrame, key: str | None, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` to rows read from Parquet: by key if one is given, otherwise at random."""
    if key is None:
        return split_at_random(df, train_percent, row_random_sql(df.columns[:1], seed))
    return split_by_key(df, key, train_percent, seed)


def sample_bucket(key: str, seed: int = SEED) -> str:
    """Build SQL for a key's sample bucket (0 to 99); a p% sample contains the buckets below p."""
    return hash_bucket(quote(key), f"{seed}-sample-", 100)


def sample_by_key(
    df: DataFrame, key: str, percent: float, seed: int = SEED
) -> DataFrame:
    """Return the rows for ``percent``% of the keys. Smaller samples are subsets of larger ones.

    Whole percentages use ``sample_bucket``; for fractional ones, the rest of the hash subsamples
    the last bucket.
    """
    if percent >= 100:
        return df
    hash_expr = key_hash(quote(key), f"{seed}-sample-")
    bucket_offset = f" + {hash_expr} / {2**32}" if percent % 1 else ""
    return df.where(f"{sample_bucket(key, seed)}{bucket_offset} < {double(percent)}")


def sample_at_random(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return df if fraction >= 1 else df.sample(fraction=fraction, seed=seed)


def assign_folds(
    df: DataFrame, key: str, n_folds: int, output_col: str = "fold", seed: int = SEED
) -> DataFrame:
    """Add each row's 0-based validation fold, independent of its split and sample assignment."""
    fold_expr = hash_bucket(quote(key), f"{seed}-fold-", n_folds)
    return df.selectExpr("*", f"{fold_expr} AS {quote(output_col)}")
