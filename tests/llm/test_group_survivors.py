"""Which document of a near-duplicate group stays when ids repeat or are missing."""

from strata.llm import simhash_dedup


def test_every_group_keeps_one_document(spark):
    rows = [(1, "one river runs to the sea"), (1, "a green house over the market"), (2, "a green house over the market"),
            (None, "night walks in stone and token"), (None, "night walks in stone and token"),
            (None, "one river runs to the sea"), (3, "twelve more words of no use")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.text, r.doc_id) for r in simhash_dedup.without_duplicates(docs, 4, 4).collect())
    assert got == [("a green house over the market", 1), ("night walks in stone and token", None),
                   ("one river runs to the sea", 1), ("twelve more words of no use", 3)]
