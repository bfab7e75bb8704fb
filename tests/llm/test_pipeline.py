"""End-to-end tests that each corpus pipeline stage correctly transforms the previous stage's output."""

import hashlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from holdfast.llm.corpus import DOCUMENT_COLUMNS
from holdfast.sources.workspace import Workspace
from tests.llm.comparison import row_multiset
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.llm.test_jaccard import brute_force_clusters


@pytest.fixture(scope="module")
def written(spark, small_dir, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("pipeline")))
    corpus_pipeline.run(spark, small_dir, workspace.root)
    tables = {
        name: pd.read_parquet(workspace.path(name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert [tuple(table.columns) for table in tables.values()][:-1] == [
        DOCUMENT_COLUMNS
    ] * 4
    return {
        name: table.set_index("doc_id").sort_index() for name, table in tables.items()
    }


def test_drops_toxic_documents_and_keeps_clean_ones(written, documents):
    retention_rates = (
        pd.Series(documents.index.isin(written["toxicity"].index))
        .groupby(documents.toxic)
        .mean()
    )
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.15


def test_removes_boilerplate_and_preserves_duplicate_document_bodies(written):
    before = written["toxicity"]
    after = written["line_dedup"]
    frequent_lines = dict(
        Counter(
            line for text in before.text for line in set(text.split("\n"))
        ).most_common(5)
    )
    assert after.index.equals(before.index) and after.n_chars.equals(
        after.text.str.len()
    )
    assert not any(
        line in text.split("\n") for line in frequent_lines for text in after.text
    )
    assert 0.95 < after.n_chars.sum() / before.n_chars.sum() < 1


def test_keeps_one_document_per_near_duplicate_cluster(written):
    before = written["line_dedup"]
    assert written["near_duplicates"].equals(
        before.iloc[sorted({row[2] for row in brute_force_clusters(before.text)})]
    )


def test_mixing_halves_corpus_and_favours_low_resource_languages(written):
    before = written["near_duplicates"]
    after = written["mixing"]
    assert after.index.is_unique and after.equals(before.loc[after.index])
    tokens_in, tokens_out = (
        table.text.str.split().str.len().groupby(table.lang).sum()
        for table in (before, after)
    )
    assert (
        tokens_out.sum() / tokens_in.sum() == pytest.approx(0.5, abs=0.08)
        and tokens_out["en"] / tokens_in["en"] < tokens_out["es"] / tokens_in["es"]
    )


def test_encodes_every_sampled_document(written):
    encoded = written["byte_pair_encoding"]
    digests = written["mixing"].text.map(
        lambda text: hashlib.sha256(text.encode()).hexdigest()
    )
    assert encoded.decoded_sha256.equals(digests)
    assert encoded.n_tokens.equals(encoded.token_ids.map(len))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_dir, odd, empty, name, stage
):
    output_ids = row_multiset(stage(spark, odd, small_dir), "doc_id")
    input_ids = Counter((doc_id,) for doc_id, _ in EDGE_CASE_TEXTS)
    if name == "mixing":
        assert (
            output_ids <= input_ids
            and output_ids[None,] == 2
            and output_ids[7,] in (0, 2)
        )
    else:
        assert output_ids == input_ids - Counter(
            {(7,): 2} if name == "near_duplicates" else {}
        )
    assert stage(spark, empty, small_dir).collect() == []
