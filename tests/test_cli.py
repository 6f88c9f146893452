import json
from functools import partial
from pathlib import Path

import pytest

from sightline.cli import discover_commands, main
from sightline.operators.inference import Model
from sightline.sources.store import Store
from tests.support import settings

# Stub model that returns each input unchanged.
ECHO = Model(partial(partial, list))


@pytest.fixture
def run(spark, data_dir, tmp_path):
    def run_command(name, *options, source=data_dir):
        with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([name, "--input", str(source), "--output", str(tmp_path), *options])
        return Store(spark, tmp_path)

    return run_command


def test_report_accepts_options_and_is_stored_under_its_name(run):
    assert run("top_products", "--k", "3")["top_products"].read().count() == 3


def test_purchase_job_accepts_custom_shard_ranges(run):
    store = run(
        "purchase_propensity_job",
        "--training",
        "20160701..20161130",
        "--scoring",
        "20161201..20161231",
    )
    assert {
        row.table_suffix[:6] for row in store["purchase_predictions"].read().collect()
    } == {"201612"}


def test_latency_report_is_written_as_json(run):
    (folder,) = run("latency_report_job")["latency_report"].folders
    records = [
        json.loads(line)
        for file in Path(folder).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [record["scope"] for record in records].count("all") == 1 and all(
        "p99" in record for record in records
    )


def test_model_is_loaded_from_import_path(run):
    store = run("inspection_request_job", "--model", f"{__name__}:ECHO")
    assert (
        store["inspection_replies"].read().first().reply.startswith('{"image_bytes": "')
    )


@pytest.mark.parametrize(
    ("model_type", "metric", "best", "prediction"),
    [
        ("LOGISTIC_REG", "roc_auc", 1, "predicted_y"),
        ("linear_reg", "rmse", 0, "predicted_y"),
        ("kmeans", "mean_squared_distance", 0, "centroid_id"),
    ],
)
def test_train_evaluate_apply_and_explain_model(
    spark, run, tmp_path, model_type, metric, best, prediction
):
    table_path = tmp_path / "own_table"
    spark.range(40).selectExpr("id", "id % 2 * 10 AS x", "id % 2 AS y").write.parquet(
        str(table_path)
    )
    options = [
        "--model-type",
        model_type,
        "--label",
        "y",
        "--exclude",
        "id",
        "--clusters",
        "2",
    ]
    run("train_model_job", *options, source=table_path)
    metrics = run("evaluate_model", source=table_path)["evaluate_model"].read().first()
    assert metrics[metric] == pytest.approx(best, abs=1e-4)
    assert {"id", prediction} <= set(
        run("apply_model", source=table_path)["apply_model"].read().columns
    )
    assert run("explain_model", source=tmp_path)["explain_model"].read().count() == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ["latency_report_job", "--input", "in"],
        ["inspection_request_job", "--output", "out"],
        ["generation_job", "--input", "in", "--output", "out"],
    ],
)
def test_exits_on_missing_required_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "required" in capsys.readouterr().err


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_commands())
