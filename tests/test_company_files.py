"""How the company files are printed. All names, texts and prices are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from candlemill.plans import steps
from candlemill.session import BATCH_BYTES_KEY, SETTINGS, WINDOW_BUFFER_ROWS_KEY
from candlemill.sources import csv_files, staging
from tests.faults import part_files
from tests.markets import make_bar, day, write_market


def test_typed_columns_are_written_as_standard_csv_across_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    cases = [
        ((10.0, 2**63 - 1, " Oil ", 10.0), "10.0,9223372036854775807, Oil ,10.0"),
        ((0.0, 0, "", -0.0), '0.0,0,"",-0.0'),
        ((0.1 + 0.2, -1, 'a,"b"', 1e300), '0.30000000000000004,-1,"a,""b""",1e+300'),
        ((math.inf, 1, "a\nb", -math.inf), 'Infinity,1,"a\nb",-Infinity'),
        ((math.nan, 1, "a\rb", None), 'NaN,1,"a\rb",'),
        ((-3.0, None, "Café", 2.5), "-3.0,,Café,2.5"),
        ((None, None, None, None), ",,,"),
    ]
    df = session.createDataFrame(
        [("A", *values) for values, _ in cases],
        "k string, x double, n long, t string, y double",
    )

    csv_files.write_by_key(df.coalesce(1), str(tmp_path), "k", "x,n,t,y")

    (file,) = part_files(tmp_path / "k=A")
    assert file.read_bytes().decode() == "x,n,t,y\n" + "".join(
        f"{line}\n" for _, line in cases
    )


def test_date_format_matches_spark_string_cast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    years = [2024, None, 1000, 9999, 10_000, None, 999, 0, -1, -40_000, 5_000_000]
    df = session.createDataFrame([("A", year) for year in years], "k string, year int")
    df = df.selectExpr("k", "make_date(year, 12, 31) AS day").coalesce(1)

    csv_files.write_by_key(df, str(tmp_path), "k", "day")

    (file,) = part_files(tmp_path / "k=A")
    expected = [text or "" for (text,) in df.selectExpr("string(day)").collect()]
    assert file.read_text().splitlines() == ["day", *expected]


def test_arbitrary_doubles_and_years_round_trip_exactly(spark, tmp_path):
    closes = np.frombuffer(np.random.default_rng(0).bytes(8 * 5000)).tolist()
    closes += [
        5e-324,
        1.7976931348623157e308,
        2.0**53,
        1e10,
        1e10 - 1,
        -0.0,
        math.nan,
        -math.inf,
    ]
    double_columns = "open_price high_price low_price adj_close market_cap high_52w low_52w sma_50 sma_200"
    staged = spark.createDataFrame(
        enumerate(closes), "volume long, close_price double"
    ).selectExpr(
        "*",
        "'A' AS company",
        "'Oil' AS industry",
        "make_date(int(volume * 9 - 100), 3, 1) AS trade_date",
        *[
            f"close_price / {n} AS {name}"
            for n, name in enumerate(double_columns.split(), 1)
        ],
    )

    staging.write_company_files(staged.coalesce(1), str(tmp_path))

    string_casts = [f"string({name})" for name in staged.columns]
    for reloaded in (
        staging.read_files_for_companies(staged, str(tmp_path), len(closes)),
        staging.read_company_files(spark, str(tmp_path)),
    ):
        assert (
            reloaded.selectExpr(*string_casts).collect()
            == staged.selectExpr(*string_casts).collect()
        )


@pytest.mark.parametrize(
    "chosen", [{}, {BATCH_BYTES_KEY: "4096", WINDOW_BUFFER_ROWS_KEY: "7"}]
)
def test_write_uses_tuned_buffer_settings_unless_overridden(
    spark, tmp_path, monkeypatch, chosen
):
    tuned_conf = {
        BATCH_BYTES_KEY: str(2**31 - 1),
        WINDOW_BUFFER_ROWS_KEY: SETTINGS[WINDOW_BUFFER_ROWS_KEY],
    }
    session = spark.newSession()
    original_save = DataFrameWriter.save
    captured_confs = []
    session.conf.unset(WINDOW_BUFFER_ROWS_KEY)
    for key, value in chosen.items():
        session.conf.set(key, value)

    def get_buffer_conf() -> dict[str, str]:
        return {
            key: value for key in tuned_conf if (value := session.conf.get(key, None))
        }

    def spy_save(writer: DataFrameWriter) -> None:
        captured_confs.append(get_buffer_conf())
        original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    data_dir = write_market(
        tmp_path, universe=[("A",)], price_bars=[make_bar("A", day(0), 1.0, 2.0)]
    )

    assert steps.company_csv_read(session, data_dir, str(tmp_path)).count() == 1

    assert captured_confs == [tuned_conf | chosen]
    assert get_buffer_conf() == chosen
