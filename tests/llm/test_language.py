"""Languages of small made-up corpora."""

from pyspark.sql import functions as F

from strider.llm.language import identify, identify_documents

WORDS = {
    "en": "the house and the garden were empty when they came back from the long journey through the hills",
    "de": "das haus und der garten waren leer als sie von der langen reise durch die berge nach hause kamen",
    "fr": "la maison et le jardin étaient vides quand ils sont revenus du long voyage à travers les collines",
}


def corpus():
    rows = []
    for i in range(90):
        lang = list(WORDS)[i % 3]
        words = WORDS[lang].split()
        text = " ".join(words[(i * 7 + j * 5) % len(words)] for j in range(12))
        rows.append((i, text, lang if i % 10 else "en-GB", f"host-{lang}", "shop"))
    return rows


def test_text_outweighs_a_wrong_declaration_and_hosts_decide_short_texts(spark):
    rows = corpus() + [(100, None, "en", "host-en", ""), (101, "12 34 !?", "de", None, ""), (102, "x", None, "host-fr", ""),
                       (103, "die berge und das haus " * 3000, "fr", "host-fr", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, host string")
    found = {r.doc_id: r for r in identify_documents(docs).collect()}
    assert len(found) == len(rows) and found[5].host == "shop"
    assert all(found[i].language == list(WORDS)[i % 3] for i in range(90))
    assert found[100].language == found[101].language == "und" and found[103].language == "de"
    assert 0 < found[5].confidence <= 1


def test_address_suffix_and_empty_table(spark):
    rows = [(i, t, l, None, {"en": "uk", "de": "de", "fr": "fr"}[l[:2]]) for i, t, l, _, _ in corpus() if i % 10]
    rows.append((200, "ma", None, None, "fr"))
    docs = spark.createDataFrame(rows, "id long, text string, lang string, host string, suffix string")
    arguments = (F.col("text"), F.col("lang"), F.col("host"), F.col("suffix"))
    assert identify(docs, *arguments).where("id = 200").first().language == "fr"
    assert identify(docs.limit(0), *arguments).count() == 0


def test_texts_that_are_not_returned_are_not_stored(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string, host string")
    found = identify_documents(docs, keep=["doc_id"])
    assert found.columns == ["doc_id", "language", "confidence"]
    assert "text" not in spark.read.parquet(*found.inputFiles()).columns
    assert sorted(found.collect()) == sorted(identify_documents(docs).select(*found.columns).collect())
