"""Tests for Parquet reader selection when a folder of converted files has untyped columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feltmill.schema import ARCHIVE_SCHEMA
from feltmill.sources.converted import load_converted_folder
from feltmill.sources.tables import arrow_schema
from tests.support.archive import hand, seat
from tests.support.compare import assert_same_rows
from tests.support.work import plan_text


@pytest.mark.parametrize("unit", ["ns", "us"])
@pytest.mark.parametrize(
    ("untyped", "batched"),
    [
        (["prize", "ante", "hand_time_local", "pot_breakdown"], "true"),
        (["card_combination", "board_flop"], "false"),
    ],
)
def test_only_untyped_string_columns_disable_vectorized_reader(
    spark, tmp_path, unit, untyped, batched
):
    hands = [
        hand(seat("a", 1), hand_id=1),
        hand(seat("b", 1), hand_id=2, prize=2.5, card_combination="a pair"),
    ]
    for rows, untyped_columns in zip(hands, [untyped, []], strict=True):
        table = pa.Table.from_pylist(rows, arrow_schema(ARCHIVE_SCHEMA))
        columns = {name: table[name] for name in ARCHIVE_SCHEMA}
        columns |= {
            name: table[name].cast(pa.timestamp(unit))
            for name in ("hand_time_cet", "hand_time_local")
        }
        columns |= {name: pa.array(table[name].to_pylist()) for name in untyped_columns}
        pq.write_table(pa.table(columns), tmp_path / f"{rows[0]['hand_id']}.parquet")
    loaded_df = load_converted_folder(spark, str(tmp_path))
    assert f"Batched: {batched}" in plan_text(loaded_df)
    assert_same_rows(loaded_df, [row for rows in hands for row in rows])
