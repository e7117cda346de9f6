"""Catalog of queries by name, used by the CLI and the tests."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from haulbook.queries import (
    audits,
    intake,
    predictions,
    pricing,
    reports,
    statements,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        intake,
        pricing,
        statements,
        upkeep,
        reports,
        audits,
        streams,
        predictions,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
