"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from pathlib import Path

import corpus_pipeline
from hopweave.llm.corpus import SCHEMAS, read_table
from hopweave.llm.pieces import SentencePieceModel
from hopweave.llm.queries import PIECE_MODEL
from hopweave.llm.vocabularies import get_vocabulary_path
from hopweave.operators.relational import create_small_table
from hopweave.plans.snapshots import get_shared_folder
from tests.llm.support import EDGE_CASE_TEXTS, random_words, with_clashing_columns


def write_corpus(spark, corpus_dir: Path, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        create_small_table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    passage = random_words(1, 70)
    benchmark_item = random_words(2, 25)
    clean_docs = {n: random_words(100 + n, 120) for n in range(60)} | {
        60: [*random_words(3, 90), *passage]
    }
    toxic_docs = {n: [*random_words(n, 50), "zorb"] for n in range(200, 215)}
    dropped_docs = {
        300: clean_docs[5],
        301: [*clean_docs[6], "more"],
        302: [*random_words(4, 40), *benchmark_item, *random_words(5, 9)],
    }
    text_with_passage = f"{' '.join(random_words(6, 80))}\n{' '.join(passage)}"
    retained_texts = {n: " ".join(words) for n, words in clean_docs.items()} | dict(
        enumerate(EDGE_CASE_TEXTS, 400)
    )
    texts = (
        retained_texts
        | {n: " ".join(words) for n, words in (toxic_docs | dropped_docs).items()}
        | {303: text_with_passage}
    )
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(n, text, None, "web", None) for n, text in texts.items()],
        labels=[
            (n, None, int(n in toxic_docs)) for n in [*clean_docs, *toxic_docs][:-2]
        ],
        benchmark=[(0, " ".join(benchmark_item))],
    )
    scratch_dir = Path(get_shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1
    decoded_df = SentencePieceModel(spark, get_vocabulary_path(PIECE_MODEL)).decode(
        encoded_df
    )
    assert dict(decoded_df.collect()) == retained_texts | {
        303: text_with_passage.partition("\n")[0]
    }


def test_stages_handle_empty_corpus_and_preserve_schema(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path)
    docs_df = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    results = [stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
