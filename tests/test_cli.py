from datetime import datetime

import pytest

from tests.support import to_multiset
from tillhouse.cli import build_parser, main
from tillhouse.jobs import JOBS


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_target_requires_run_time(capsys):
    with pytest.raises(SystemExit):
        main(["warehouse_batch_run", "somewhere", "--target", "somewhere"])
    assert "--target needs --run-time" in capsys.readouterr().err


def test_two_daily_runs_from_raw_folders(spark, tmp_path, target, warehouse):
    # These customers and orders are synthetic test data.
    exports = {
        "2025-03-01": {
            "Customer": "1,Ann Oak\n2,Bo Elm",
            "order": "A,1,10.50,3/1/2025,,Card\nB,2,4,3/1/2025",
        },
        "2025-03-02": {
            "Customer": "1,Ann Elm\n2,Bo Elm",
            "order": "A,1,12,3/2/2025,,Card\nC,1,1,3/2/2025,,Cash",
        },
    }
    for day, files in exports.items():
        (tmp_path / day).mkdir()
        for feed, records in files.items():
            (tmp_path / day / f"{feed}.csv").write_text(f"header\n{records}\n")
        options = [
            "--target",
            target,
            "--raw-folder",
            str(tmp_path / day),
            "--run-time",
            day,
        ]
        main(["warehouse_batch_run", target, *options])
    main(["revenue_per_customer", target, "--output", str(tmp_path / "revenue")])

    assert to_multiset(spark.read.parquet(str(tmp_path / "revenue"))) == to_multiset(
        [("1", 13.0), ("2", 4.0)]
    )
    day1, day2 = map(datetime.fromisoformat, exports)
    versions_df = warehouse.read("customer_dim").select(
        "customer_name", "start_date", "end_date"
    )
    assert to_multiset(versions_df) == to_multiset(
        [("Ann Oak", day1, day2), ("Ann Elm", day2, None), ("Bo Elm", day1, None)]
    )
    order_payments_df = warehouse.read("order_fact").join(
        warehouse.read("payment_method_dim"), "payment_method_id"
    )
    assert to_multiset(
        order_payments_df.select("order_id", "payment_method")
    ) == to_multiset([("A", "Card"), ("C", "Cash")])
