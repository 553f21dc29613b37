"""A caller's own functions, called from SQL over named views."""

from __future__ import annotations

import itertools
import unicodedata

import pandas as pd

from tidemark.operators import custom
from tidemark.sources.tables import load_table


def _plain(text: pd.Series) -> pd.Series:
    """Letters without their accents."""
    return text.str.normalize("NFD").str.replace("[\u0300-\u036f]", "", regex=True)


def _runs(text: str) -> list[tuple[str, int]]:
    """Kinds of neighbouring characters and how many there are of each."""
    return [(kind, len(list(run))) for kind, run in itertools.groupby(text or "", unicodedata.category)]


def test_sql_calls_functions_of_columns_and_of_rows(spark, data_root):
    feed = load_table(spark, f"{data_root}/odd", "text_feed")
    feed.createOrReplaceTempView("custom_lines")
    custom.register_map(spark, "plain_letters", _plain, "string")
    custom.register_flat_map(spark, "character_runs", _runs, "kind string, length int")
    lines = {r.seq: r.line for r in feed.collect()}

    got = {r.seq: r.plain for r in spark.sql("SELECT seq, plain_letters(line) AS plain FROM custom_lines").collect()}
    assert got == dict(zip(lines, _plain(pd.Series(list(lines.values())))))

    rows = spark.sql("SELECT seq, r.kind, r.length FROM custom_lines, LATERAL character_runs(line) r").collect()
    assert sorted(map(tuple, rows)) == sorted((seq, *run) for seq, line in lines.items() for run in _runs(line))
