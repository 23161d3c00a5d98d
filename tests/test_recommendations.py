"""Recommended emotes against held-out live chat and on small made-up tastes."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlens.operators.recommendations import paid_uses, recommend
from chatlens.plans import audience
from chatlens.plans.context import ChatData


def test_recommendations_follow_taste(spark):
    groups = [[f"cat{i}" for i in range(6)], [f"dog{i}" for i in range(6)]]
    dictionary = spark.createDataFrame([(c, str(i), False, 500) for i, c in enumerate([*groups[0], *groups[1], "never"])],
                                       "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT")
    # Made-up chat: each chatter uses four emotes of one group.
    said = [(f"u{g}{n}", " ".join(c for i, c in enumerate(groups[g]) if i not in (n % 6, (n + 1) % 6))) for g in (0, 1) for n in range(30)]
    said += [("all", " ".join([*groups[0], *groups[1], "never"])), (None, "cat1"), ("u00", None), ("quiet", "nothing")]
    uses = paid_uses(spark.createDataFrame(said, "username STRING, message STRING"), dictionary)
    rows = recommend(uses, dictionary, 2).collect()
    assert len(rows) == 120 and {r["username"] for r in rows} == {u for u, _ in said[:60]}
    for r in rows:
        group, n = int(r["username"][1]), int(r["username"][2:])
        assert r["emote_name"] in {groups[group][n % 6], groups[group][(n + 1) % 6]}
    assert recommend(uses.limit(0), dictionary).count() == 0



def test_recommendations_are_used_later(spark, sf001, k=10):
    data = ChatData(spark, sf001)
    live = (data.messages("username", "message").select("username", F.explode(F.split("message", " ")).alias("emote_name")).distinct())
    uses = paid_uses(data.archive(), data.dictionary()).select("username", F.explode("used").alias("emote_name")).persist()
    said = (data.archive().select(F.explode(F.split("message", " ")).alias("emote_name")))
    popular = said.join(uses.select("emote_name").distinct(), "emote_name").groupBy("emote_name").agg(F.count(F.lit(1)).alias("n"))
    unused = (uses.select("username").distinct().crossJoin(popular)
              .join(uses, ["username", "emote_name"], "left_anti"))
    best = Window.partitionBy("username").orderBy(F.desc("n"), "emote_name")
    plain = unused.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    made = audience.emote_recommendations(spark, sf001, k).persist()
    assert made.groupBy("username", "emote_name").count().where("count > 1").isEmpty()
    assert made.join(uses, ["username", "emote_name"]).isEmpty()
    hits, expected = [rows.join(live, ["username", "emote_name"], "left_semi").count() for rows in (made, plain)]
    assert hits >= 0.95 * expected > 0, (hits, expected)
