"""Tests for the corpus CLI, whose commands exchange data through Parquet tables."""

import pytest

from hazecast.llm import cli
from tests.llm.texts import make_documents, generate_text


def test_encode_decode_and_shard_preserve_documents(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    texts = [generate_text(seed, 30) for seed in range(20)]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/docs")
    cli.main(["encode", f"{tmp_path}/docs", f"{tmp_path}/ids"])
    cli.main(["decode", f"{tmp_path}/ids", f"{tmp_path}/texts"])
    cli.main(["shard", f"{tmp_path}/texts", f"{tmp_path}/shards", "--shards", "3"])
    assert sorted(
        row.text for row in spark.read.parquet(f"{tmp_path}/shards").collect()
    ) == sorted(texts)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    with pytest.raises(FileExistsError):
        cli.main(["encode", f"{tmp_path}/docs", f"{tmp_path}/ids"])


def test_drop_toxic_requires_labels_argument(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["drop_toxic", "in", "out"])
    assert "--labels" in capsys.readouterr().err
