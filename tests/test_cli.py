"""End-to-end tests for the CLI."""

import pytest

from clustermill import load_model
from clustermill.cli import main
from clustermill.sources.versioned import VersionedFolder


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "size,weight,kind\n0,0,small\n1,1,small\n9,9,big\n10,10,big\n"
    )
    return str(input_dir)


def read_latest_version(spark, path):
    return spark.read.parquet(VersionedFolder(spark, path).latest())


def test_cluster_saves_model_results_and_quarantine(spark, files, tmp_path, capsys):
    main(["cluster", files, str(tmp_path), "-k", "2"])
    assert "Davies-Bouldin index: 0.1111" in capsys.readouterr().out
    pairs_df = (
        read_latest_version(spark, tmp_path / "results")
        .select("classification", "prediction")
        .distinct()
    )
    assert sorted(row.prediction for row in pairs_df.collect()) == [0, 1]
    assert (
        read_latest_version(spark, tmp_path / "quarantine").first().line_text
        == "size,weight,kind"
    )
    assert load_model(spark, tmp_path / "model").model.bounds.high.tolist() == [10, 10]


def test_bounded_silhouette_is_exact_for_small_input(spark, files, tmp_path, capsys):
    main(["cluster", files, str(tmp_path), "-k", "2", "--silhouette", "bounded"])
    assert "Bounded pooled silhouette: 0.88854" in capsys.readouterr().out


def test_compare_saves_every_run(spark, files, tmp_path):
    main(["compare", files, str(tmp_path), "-k", "2", "--runs", "2", "--dim", "2"])
    assert read_latest_version(spark, tmp_path / "runs").count() == 3 * 2


def test_jobs_are_listed_and_accept_parameters(spark, data_dir, tmp_path, capsys):
    main(["jobs"])
    assert "weighted_sample" in capsys.readouterr().out
    main(["run", "weighted_sample", data_dir, "size=3", "--save", str(tmp_path)])
    assert read_latest_version(spark, tmp_path).count() == 3
