"""The style classifier: held-out accuracy against markers that its features don't hold."""

from pyspark.sql import functions as F

from hitlens.operators import classify
from hitlens.sources.tables import read_table


def test_held_out_accuracy(spark, tables_dirs):
    posts = read_table(spark, tables_dirs[-1], "posts")
    rows = classify.training_rows(posts)
    train, test = rows.randomSplit([0.7, 0.3], seed=7)
    model = classify.train(train)
    scored = (classify.flag_posts(model, test.select(F.lit("x").alias("user_id"), "text", "label"))
              .withColumn("flagged", F.col("score") >= 0.5))  # by the learned words alone
    stats = scored.agg(F.avg((F.col("flagged") == (F.col("label") == 1.0)).cast("double")).alias("acc"),
                       F.sum(F.col("label")).alias("pos"),
                       F.sum((F.col("flagged") & (F.col("label") == 1.0)).cast("int")).alias("tp")).first()
    assert stats.acc >= 0.95
    if stats.pos:
        assert stats.tp / stats.pos >= 0.5


def test_flags_the_style_without_a_marker_word(spark):
    """Posts made up for the test: the words around the markers give the style away."""
    plain = [f"the {a} was late and the {b} was cold" for a in ("bus", "train", "tea") for b in ("rain", "soup", "sea")]
    styled = [f"{m} speakest, good {a}, of yonder {b}" for m in ("thou", "hamlet") for a in ("sir", "lady") for b in ("moon", "crown")]
    model = classify.train(classify.training_rows(spark.createDataFrame([(t,) for t in plain + styled], "text string")))
    new = ["speakest, good sir, of yonder crown", "the train was cold and the tea was late", None]
    found = classify.flag_posts(model, spark.createDataFrame([(t,) for t in new], "text string")).collect()
    assert {r.text: r.flagged for r in found} == {new[0]: True, new[1]: False, None: False}


def test_marker_label_whole_words(spark):
    df = spark.createDataFrame([("Saw HAMLET tonight",), ("thou art",), ("thousand",), ("to be or  not",), (None,)],
                               "text string")
    assert [r[0] for r in df.select(classify.marker_label(F.col("text"))).collect()] == [1.0, 1.0, 0.0, 1.0, 0.0]


def test_classifier_runs_after_city_report_in_one_session(spark, tables_dirs):
    """The city report must leave no session state that breaks later jobs."""
    from hitlens.plans import social, traffic
    assert traffic.daily_city_hits(spark, tables_dirs[0]).count() > 0
    assert social.keyword_post_classifier(spark, tables_dirs[0]).count() > 0
