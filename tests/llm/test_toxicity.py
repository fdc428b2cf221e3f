import numpy as np
import pytest

from tests.llm.support import documents, random_prose, read_table_rows
from tests.support import make_df, collect_rows
from tiffin.llm.jobs import toxicity_scores
from tiffin.llm.recurrent import ForwardPass, init_parameters
from tiffin.llm.toxicity import ToxicityClassifier

# Synthetic insults used only for testing.
INSULTS = [f"grobnak{suffix}" for suffix in ("", "s", "ish", "er", "y", "ed")]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int, text string", rows)


@pytest.fixture(scope="module")
def classifier(spark):
    def make_text(n):
        insult = INSULTS[n // 4 % 6] if n % 4 == 0 else ""
        return f"{random_prose(n % 70, n)} {insult} {random_prose(n % 50, -n)}"

    docs = documents(
        spark, [(n, make_text(n)) for n in range(600)] + [(None, "x"), (600, None)]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (600, 0),
    ]
    return ToxicityClassifier.fit(docs, make_labels_df(spark, labels), max_examples=300)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_parameters(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]
    upstream = rng.normal(size=3)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, learning=True
    ).gradients(upstream)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ upstream
            values[index] += 1e-7
            numeric_grad = (
                ForwardPass(weights, inputs, mask).logits @ upstream - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numeric_grad, abs=1e-5)


def test_detects_unseen_insult_variant_at_any_position(classifier):
    words = random_prose(150, "clean").split()
    texts = [
        " ".join([*words[:pos], "GROBNAKISM!", *words[pos:]]).encode()
        for pos in range(151)
    ]
    assert (classifier.model.logits(texts) + classifier.offset).min() > 0


def test_handles_edge_case_rows(spark, classifier):
    long_text = random_prose(200_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} grobnak"),
        (None, "grobnak"),
        (2, ""),
    ]
    docs = documents(spark, rows)
    scores = collect_rows(classifier.score(docs).select("doc_id", "score"))
    assert len(scores) == 6
    assert all(
        0 <= score <= 1 and (score > 0.5) == (doc_id in (4, None))
        for doc_id, score in scores
    )
    clean_rows = collect_rows(classifier.keep_clean(docs).select("doc_id", "score"))
    assert sorted(clean_rows) == [
        (1, "extra"),
        (2, "extra"),
        (2, "extra"),
        (3, "extra"),
    ]
    assert classifier.score(documents(spark, [])).count() == 0


def test_keeps_all_documents_when_fit_without_labels(spark):
    docs = documents(spark, [(1, "grobnak"), (2, None)])
    assert (
        ToxicityClassifier.fit(docs, make_labels_df(spark, [])).keep_clean(docs).count()
        == 2
    )


def test_held_out_accuracy(spark, large_tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_tables, "labels")
    }
    scored = toxicity_scores(spark, large_tables).toPandas()
    assert len(scored) == len(read_table_rows(large_tables, "documents"))
    held_out = scored[scored.held_out]
    positive_rates = held_out.groupby(held_out.doc_id.map(labels)).predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
