"""The shared modelling tables: prepared, split, standardized and downsampled households.

Every household model starts from the same four tables. They are built once per job and
materialized with a reliable checkpoint, so iterative fits reread stored rows instead of
replaying the split and the downsampling, and an executor loss does not recompute them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.households import SCALED_COLUMNS, prepare_households
from ..operators.sampling import DOWNSAMPLE_SEED, SPLIT_SEED, downsample, train_test_split
from ..operators.scaling import apply_standardizer, fit_standardizer, stats_to_dict
from ..session import cut_lineage


@dataclass
class ModelTables:
    split: DataFrame       # prepared households with ``sample``, unscaled
    train: DataFrame       # standardized train rows
    test: DataFrame        # standardized test rows
    down: DataFrame        # standardized, downsampled train rows
    stats: dict            # fitted means and deviations of the scaled columns


def model_tables(households: DataFrame, seed: int = SPLIT_SEED, down_seed: int = DOWNSAMPLE_SEED,
                 ratio: float = 1.5, checkpoint: bool = True) -> ModelTables:
    prepared = prepare_households(households)
    split = train_test_split(prepared, seed=seed)
    if checkpoint:
        split = cut_lineage(split)
    train_raw = split.where(F.col("sample") == "train")
    stats = stats_to_dict(fit_standardizer(train_raw, SCALED_COLUMNS))
    scaled = apply_standardizer(split, stats)
    train = scaled.where(F.col("sample") == "train")
    test = scaled.where(F.col("sample") == "test")
    down = downsample(train, seed=down_seed, ratio=ratio)
    if checkpoint:
        down = cut_lineage(down)
    return ModelTables(split, train, test, down, stats)
