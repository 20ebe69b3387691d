"""Override jobs: validation of user overrides and scenario comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import overrides as ov
from tidewire.plans.common import new_store
from tidewire.sources.tables import read_table


def cleaned(spark: SparkSession, data_dir: str, store) -> DataFrame:
    clean, quarantined = ov.clean_overrides(read_table(spark, data_dir, "chain_overrides"))
    store.write(quarantined, "quarantined_overrides")
    return store.write(clean, "overrides")


def clean_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid override per scenario, article, indicator and horizon;
    invalid rows are quarantined."""
    return cleaned(spark, data_dir, new_store(spark, "clean_overrides"))


def compare_scenario_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's overrides beside the base case's, with the difference."""
    return ov.compare_with_base(cleaned(spark, data_dir, new_store(spark, "compare_scenario_overrides")))


def chain_override_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which predictions each scenario overrides, which must be scored again and which must stay."""
    return ov.propagation(cleaned(spark, data_dir, new_store(spark, "chain_override_propagation")))
