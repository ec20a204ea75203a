from pyspark.sql import functions as F

from tidings.llm.samples import labelled_texts


def test_takes_the_first_rows_of_each_label_by_hash(spark):
    labels = spark.range(60000).selectExpr("id", "if(id % 3000 = 0, 'rare', if(id % 3 = 0, 'b', 'a')) as label")
    labels = labels.union(spark.createDataFrame([(1, None), (None, "a")], "id long, label string"))
    texts = labels.select("id", F.concat(F.lit("text "), "id").alias("text")).where("id is not null").distinct()
    got = labelled_texts(texts, labels, per_label=40, longest=100)
    hashes = {}
    for row in labels.dropna().withColumn("hash", F.xxhash64("id")).collect():
        hashes.setdefault(row.label, []).append((row.hash, row.id))
    want = sorted((f"text {i}", label) for label, own in hashes.items() for _, i in sorted(own)[:40])
    assert sorted(zip(*got)) == want and len(want) == 100
