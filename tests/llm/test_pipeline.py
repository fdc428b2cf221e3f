from collections import Counter

import corpus_pipeline
from tests.llm.support import documents, random_prose
from tests.support import make_df
from tiffin.storage import materialize_as_table

BENCHMARK_ITEM = random_prose(40, "item")


def write_tables(spark, output_dir, docs, toxic_ids):
    labels = [(n, 1, int(n in toxic_ids)) for n in range(300)]
    docs.write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{output_dir}/labels"
    )
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{output_dir}/benchmark"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = {*range(0, 300, 5), 1000}
    # "grobnak" is a synthetic toxic term.
    texts = {
        n: random_prose(60, n) + " grobnak" * (n in toxic_ids)
        for n in [*range(300), 1000]
    }
    texts |= {
        1001: texts[1] + " more",
        1002: texts[1],
        1003: f"{random_prose(80, 'x')} {BENCHMARK_ITEM}",
    }
    texts |= {
        1004: None,
        1005: "",
        None: random_prose(60, "no id"),
        1006: random_prose(50_000, "long"),
    }
    rows = [
        (key, text, None, "abc"[key % 3] if key else None)
        for key, text in texts.items()
    ]
    docs = documents(spark, [*rows, rows[2]])
    write_tables(spark, tmp_path, docs, toxic_ids)

    columns = docs.columns
    input_counts = Counter([*texts, 2])
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_table(stage(spark, docs, str(tmp_path)), name)
        output_counts = Counter(row.doc_id for row in docs.select("doc_id").collect())
        assert output_counts.keys() <= input_counts.keys()
        dropped_ids[name], input_counts = (
            set(input_counts - output_counts),
            output_counts,
        )
    assert dropped_ids["toxicity"] == toxic_ids
    assert dropped_ids["near_dedup"] == {2, 1001, 1002}
    assert dropped_ids["decontamination"] == {1003}
    assert {1004, 1005} <= dropped_ids["mixing"] and max(output_counts.values()) == 3
    assert not dropped_ids["sharding"]
    assert docs.select("shard", "slot").distinct().count() == output_counts.total()


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []), set())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
