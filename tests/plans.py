"""Helpers for inspecting the physical plans of DataFrames, including those a job writes."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet within the block."""
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield captured_dfs
