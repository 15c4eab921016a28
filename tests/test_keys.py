"""Surrogate numbering and key lookups, against brute-force versions built here."""

from pyspark.sql import functions as F

from cardledger.operators import dimensions as D
from cardledger.operators import keys
from cardledger.session import small_scans


def test_number_rows_is_gapless_and_ordered(spark):
    names = [f"m{i:04d}" for i in range(500)] + ["Água", "Zebra", "bar"]
    df = spark.createDataFrame([(n,) for n in names], "nome string").repartition(7)
    out = keys.number_rows(df, ["nome"], start=41, id_col="id").collect()
    got = sorted((r.id, r.nome) for r in out)
    expected = list(enumerate(sorted(names), start=42))
    assert got == expected


def test_upsert_keeps_stored_ids_and_appends_after_the_maximum(spark):
    stored = spark.createDataFrame([(3, "Viagem"), (10, "Seguros")], "id_categoria long, nome_categoria string")
    incoming = spark.createDataFrame([("Seguros",), ("Lazer",), ("LAZER",), ("Viagem",)], "nome_categoria string")
    out = {r.nome_categoria: (r.id_categoria, r.novo) for r in D.upsert(stored, incoming, ["nome_categoria"], "id_categoria").collect()}
    assert out["Viagem"] == (3, False) and out["Seguros"] == (10, False)
    assert sorted(v[0] for k, v in out.items() if v[1]) == [11, 12]
    again = D.upsert(
        D.upsert(stored, incoming, ["nome_categoria"], "id_categoria").drop("novo"), incoming, ["nome_categoria"], "id_categoria"
    )
    assert again.filter("novo").count() == 0


def test_salted_lookup_matches_broadcast_lookup_on_a_hot_key(spark):
    # One merchant holds a third of the rows; invented names.
    rows = [("HOT",)] * 300 + [(f"m{i % 50}",) for i in range(600)] + [("missing",)]
    fact = spark.createDataFrame(rows, "nome_estabelecimento string").withColumn("valor", F.monotonically_increasing_id())
    dim = spark.createDataFrame([("HOT", 1)] + [(f"m{i}", i + 2) for i in range(50)], "nome_estabelecimento string, id long")
    broadcast = keys.lookup(fact, dim, ["nome_estabelecimento"], "id", broadcast_rows=10_000)
    salted = keys.lookup(fact, dim, ["nome_estabelecimento"], "id", broadcast_rows=1)

    def key(df):
        return sorted((r.nome_estabelecimento, r.valor, r.id) for r in df.collect())

    assert key(salted) == key(broadcast)
    assert salted.count() == len(rows)


def test_rank_desc_matches_a_window_with_ties_and_nulls(spark):
    from pyspark.sql import Window

    # Invented totals: ties, NULLs and one value shared by many rows.
    rows = [(m, f"h{i}", None if i % 7 == 0 else float((i * 37) % 11)) for m in (1, 2) for i in range(300)]
    rows += [(1, f"x{i}", 5.0) for i in range(400)]
    df = spark.createDataFrame(rows, "mes int, nome string, total double")
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("mes").orderBy(F.col("total").desc_nulls_first())))
    got = keys.rank_desc(df, ["mes"], "total", "r", broadcast_rows=1)
    assert sorted(map(tuple, got.select("mes", "nome", "r").collect())) == sorted(map(tuple, expected.select("mes", "nome", "r").collect()))


def test_missing_card_digits_match_missing_digits(spark):
    # Invented holders; the second card was exported without digits.
    key = ["nome_titular", "final_cartao"]
    rows = [("Ana Lima", "1234"), ("Ana Lima", None), ("Rui Sol", None), ("Ana Lima", None)]
    fact = spark.createDataFrame(rows, "nome_titular string, final_cartao string")
    dim = D.upsert(None, fact.distinct(), key, "id").drop("novo")
    ids = {(r.nome_titular, r.final_cartao): r.id for r in dim.collect()}
    assert len(ids) == 3 and None not in ids.values()
    assert D.upsert(dim, fact.distinct(), key, "id").filter("novo").count() == 0
    for limit in (100, 0):
        found = keys.lookup(fact, dim, key, "id", broadcast_rows=limit).collect()
        assert sorted(r.id for r in found) == sorted(ids[r] for r in rows)


def test_a_large_file_is_read_in_small_tasks(spark, scratch):
    path = f"{scratch}/numbers"
    numbers = spark.range(0, 6_000_000, 1, 1).select(F.rand(1).alias("x"))
    numbers.write.option("parquet.block.size", 1 << 20).parquet(path)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with small_scans(spark):
        tasks = spark.read.parquet(path).rdd.getNumPartitions()
    assert tasks >= 6
    assert spark.read.parquet(path).rdd.getNumPartitions() < tasks
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual
