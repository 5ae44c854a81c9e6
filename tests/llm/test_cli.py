"""End-to-end tests for the corpus CLI. All texts, insults, addresses and keys are synthetic."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from farelake import session
from farelake.llm import cli
from tests.llm.corpora import CLASHING_NAMES, documents, generate_text, with_clashes

RESULT_COLUMNS = (
    "score",
    "kept",
    "kept_text",
    "kept_bytes",
    "spans",
    "redacted",
    "contaminated",
)
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

_RNG = random.Random(20)
FIRST = generate_text(_RNG, 200)
SECOND = generate_text(_RNG, 200)


@pytest.fixture
def new_folder(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def written(new_folder):
    def write(df):
        with_clashes(df, *RESULT_COLUMNS).write.parquet(path := new_folder())
        return path

    return write


@pytest.fixture
def step(spark, new_folder, tmp_path, monkeypatch):
    """Run a CLI step, assert that it leaves no scratch data, and return its output path."""
    (scratch_dir := tmp_path / "scratch").mkdir()
    monkeypatch.setattr(session, "shared_folder", lambda _: str(scratch_dir))

    def run(name, source, *options):
        cli.main([name, source, target := new_folder(), *options])
        assert not list(scratch_dir.iterdir())
        return target

    return run


def read_texts(path):
    rows = pq.read_table(path).to_pylist()
    assert all(
        row[name] == "mine" for row in rows for name in CLASHING_NAMES + RESULT_COLUMNS
    )
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    ("name", "later", "left"),
    [
        ("dedup-lines", f"{SECOND}\n{FIRST}é", {2: SECOND}),
        ("dedup-passages", f"{FIRST}è", {2: "�"}),
        ("dedup-documents", f"{FIRST} ka", {}),
        ("redact-personal", "write to ka@lo.example", {2: "write to [EMAIL]"}),
    ],
    ids=["lines", "passages", "documents", "personal"],
)
def test_step_cleans_only_the_later_document(spark, written, step, name, later, left):
    source = written(documents(spark, {1: f"{FIRST}é", 2: later}))
    assert read_texts(step(name, source)) == {1: f"{FIRST}é", **left}


def test_dedup_vectors_removes_near_duplicates(spark, written, step):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, None)]
    source = written(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(
        pq.read_table(step("dedup-vectors", source))["vec_id"].to_pylist()
    ) == [1, 3, 4]


def test_decontaminated_documents_are_packed(spark, written, step):
    benchmark_path = written(documents(spark, {7: SECOND}).toDF("item_id", "text"))
    source = written(documents(spark, {1: FIRST, 2: SECOND}))
    packed_path = step(
        "pack", step("decontaminate", source, "--benchmark", benchmark_path)
    )
    assert set(
        pq.read_table(packed_path)["doc_ids"].combine_chunks().flatten().to_pylist()
    ) == {1}


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_saved_model_filters_unseen_documents(spark, written, step, kind):
    rng = random.Random(21)
    texts = {
        n: generate_text(rng, 60) + " GROBX!!" * (9 * (n % 3 == 0)) for n in range(90)
    }
    labels = [(n, int(n % 3 > 0), int(n % 3 == 0)) for n in range(60)]
    source = written(documents(spark, texts))
    labels = written(spark.createDataFrame(labels, LABEL_SCHEMA))
    model_path = step(f"train-{kind}", source, "--labels", labels)
    filtered_path = step(f"filter-{kind}", source, "--model", model_path)
    assert read_texts(filtered_path) == {n: text for n, text in texts.items() if n % 3}
    with pytest.raises(ValueError, match=f"holds a {kind} model"):
        step("redact-secrets", source, "--model", model_path)


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_filter_rejects_model_trained_without_examples(spark, written, step, kind):
    source = written(documents(spark, {1: FIRST}))
    model_path = step(
        f"train-{kind}",
        source,
        "--labels",
        written(spark.createDataFrame([], LABEL_SCHEMA)),
    )
    with pytest.raises(ValueError, match="learnt"):
        step(f"filter-{kind}", source, "--model", model_path)


def test_saved_model_redacts_secrets(spark, written, step, new_folder):
    source = written(documents(spark, {1: FIRST, 2: "ka token=x9Yq2Lm0Zt4 lo"}))
    reviewed = [("", "ka-lo-mi-ren-tu-wa", "", 0)]
    reviewed = spark.createDataFrame(reviewed, ["before", "value", "after", "label"])
    reviewed.write.parquet(findings_path := new_folder())
    model_path = step("train-secrets", source, "--findings", findings_path)
    redacted_path = step("redact-secrets", source, "--model", model_path)
    assert read_texts(redacted_path) == {1: FIRST, 2: "ka [ASSIGN] lo"}


def test_existing_output_path_is_not_overwritten(spark, written):
    source = written(documents(spark, {1: FIRST, 2: FIRST}))
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["dedup-lines", source, source])
    assert read_texts(source) == {1: FIRST, 2: FIRST}
