"""The corpus pipeline on the smallest stored tables."""

import corpus_pipeline
from strider.llm.common import read_table
from strider.llm.minhash import near_duplicates

from tests.conftest import data_dir


def test_stages(spark):
    folder = data_dir("sf0.001")
    docs = first = read_table(spark, folder, "documents")
    counts = [docs.count()]
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, folder)
        assert docs.schema.names == first.schema.names, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_scattered_changes_are_no_near_duplicate(spark):
    """Four changed words of 100 leave 85% of the two-word shingles but 66% of the five-word ones."""
    words = [f"w{i}" for i in range(100)]
    changed = [f"x{i}" if i in (20, 40, 60, 80) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs, 2).collect()} == {1}
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 2]


def test_documents_stay_if_none_declares_a_language(spark):
    docs = spark.createDataFrame([(1, "the house and the garden", None, "a"), (2, "das haus", None, "b")], "doc_id long, text string, lang string, source string")
    assert corpus_pipeline.keep_languages(spark, docs, "").count() == 2
