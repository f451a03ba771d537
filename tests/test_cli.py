"""Test the command-line interface."""

import pytest

from lanewise import catalog, cli
from lanewise.plans.dashboard.kpis import run_carrier_scorecard
from lanewise.sources import schemas
from lanewise.sources.csv_files import read_csv
from lanewise.sources.inputs import read_input
from lanewise.sources.star_csv import SPANISH_HEADERS
from lanewise.streaming.feed import TriggerConfig
from tests.support import assert_same_rows, day, query_with_fact, to_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "job, option, text, value",
    [
        ("overdue_order_queue", "as_of", "2025-01-31", day("2025-01-31")),
        ("reallocation_impact", "region", "123", "123"),
        ("star_schema_build", "spanish", "false", False),
        ("status_counts", "by", '["dest_region"]', ["dest_region"]),
        ("stream_fact_upsert", "pace", "5 minutes", TriggerConfig("5 minutes")),
    ],
)
def test_options_are_parsed_to_parameter_types(job, option, text, value):
    args = cli.build_parser().parse_args(
        [job, "in", f"--{option.replace('_', '-')}", text]
    )
    assert getattr(args, option) == value


def test_saves_requested_measures_as_csv(spark, small_dir, tmp_path):
    cli.main(
        [
            *(
                "dashboard_measure_evaluation",
                small_dir,
                "--measures",
                '["sales_sply"]',
            ),
            *("--by", "[]", "--where", '{"segment": "Particular"}', "--grain", "year"),
            *(
                "--period",
                "2025-01-01..2025-12-31",
                "--save",
                str(tmp_path),
                "--format",
                "csv",
            ),
        ]
    )
    schema = schemas.build_schema(period_start=schemas.DATE, sales_sply=schemas.MONEY)
    expected = query_with_fact(
        small_dir,
        "SELECT DATE '2025-01-01' AS period_start, sum(sales_amount) AS sales_sply"
        " FROM wide_fact WHERE segment = 'Particular' AND year(order_date) = 2024",
    )
    assert_same_rows(read_csv(spark, str(tmp_path), schema), expected)


def test_runs_ad_hoc_sql_over_tables_and_views(spark, small_dir, capsys):
    statement = "SELECT count(*) > 0 FROM carrier_scorecard JOIN dim_carrier USING (carrier_name)"
    cli.main(["sql", small_dir, "--statement", statement])
    assert "true" in capsys.readouterr().out


def test_csv_import_preserves_row_order_and_feeds_reports(spark, tmp_path):
    header = ",".join(SPANISH_HEADERS[name] for name in schemas.RECORD.names)
    lines = [
        f"O{n % 400},C1,P1,K1,Sur,{n},1,1,2025-03-03,2025-03-06,,"
        for n in range(1, 601)
    ]
    files = {
        "shipments/1.csv": [header, *lines[:100]],
        "shipments/2.csv": [header, *lines[100:]],
        "customers": [
            "id_cliente,segmento,region,antiguedad_años",
            "C1,Particular,Sur,2",
        ],
        "products": [
            "id_producto,categoria,subcategoria,precio_base,costo_base",
            "P1,A,B,57,12",
        ],
        "carriers": ["id,nombre,sla_dias", "K1,Veloz,3"],
    }
    (tmp_path / "shipments").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_text("\n".join(content), "utf-8")
    source_args = [
        f"--{n}={tmp_path / n}"
        for n in ("shipments", "customers", "products", "carriers")
    ]
    data_dir = str(tmp_path / "inputs")
    cli.main(["import_csv", data_dir, *source_args, "--spanish=true"])

    imported_df = read_input(spark, data_dir, "staging_shipments")
    assert to_sorted_rows(imported_df.select("ingest_seq", "sales_amount")) == [
        (n, n) for n in range(1, 601)
    ]
    assert run_carrier_scorecard(spark, data_dir).first()[:2] == ("Veloz", 400)
