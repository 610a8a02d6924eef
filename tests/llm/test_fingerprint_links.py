"""How fingerprints meet."""

from tessera.llm import simhash


def test_fingerprint_variants_are_never_broadcast(spark, capsys):
    simhash.fingerprint_links(spark.createDataFrame([(1,), (3,)], "fp long")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_groups_of_documents_are_never_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], "doc_id long, text string")
    for found in (simhash.near_duplicate_groups(docs), simhash.keep_one_per_group(docs)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
