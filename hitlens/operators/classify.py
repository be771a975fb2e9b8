"""A text classifier that flags posts written in a Shakespearean style.

Training labels come from a small lexicon of markers (the play and the poet named in
any case, archaic pronouns and verb forms).  A logistic regression on hashed word
counts learns from those labels with the markers themselves taken out of the text, so
it has to learn the words that travel with them.  A post is flagged for a marker, or for
a high score without one.  Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words and phrases that mark a post as Shakespearean for training.
STYLE_MARKERS = ["shakespeare", "hamlet", "to be or not", "thou", "thee", "thy", "doth", "hath",
                 "wherefore", "forsooth"]
NUM_FEATURES = 1 << 16


def _markers() -> str:
    phrases = "|".join(m.replace(" ", r"\s+") for m in STYLE_MARKERS)
    return rf"(?<![a-z])({phrases})(?![a-z])"


def marker_label(text) -> F.Column:
    """1.0 when the lower-cased text holds a marker as a whole word or phrase."""
    return F.lower(F.coalesce(text, F.lit(""))).rlike(_markers()).cast("double")


def without_markers(text) -> F.Column:
    """The lower-cased text with every marker taken out: all that the model may learn from."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _markers(), " ")


def training_rows(posts: DataFrame) -> DataFrame:
    """Distinct non-empty post texts with their marker label and a class weight that
    balances the rare positive class."""
    rows = (posts.where(F.col("text").isNotNull() & (F.trim("text") != ""))
            .select("text").distinct().withColumn("label", marker_label(F.col("text"))))
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    pos_w = 0.5 / share if share > 0 else 1.0
    neg_w = 0.5 / (1.0 - share) if share < 1 else 1.0
    return rows.withColumn("weight", F.when(F.col("label") == 1.0, pos_w).otherwise(neg_w))


def style_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_unmarked", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=100, regParam=0.001),
    ])


def train(rows: DataFrame) -> PipelineModel:
    return style_pipeline().fit(rows.withColumn("_unmarked", without_markers(F.col("text"))))


def flag_posts(model: PipelineModel, posts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Posts with ``score`` (probability of the style by all words but the markers) and
    ``flagged``: a marker, or a score of at least ``threshold``."""
    scored = model.transform(posts.withColumn("_unmarked", without_markers(F.col("text"))))
    prob = F.element_at(vector_to_array("probability"), 2)
    return (scored.select(*posts.columns, prob.alias("score"))
            .withColumn("flagged", (marker_label(F.col("text")) == 1.0) | (F.col("score") >= threshold)))


def tag_styled_authors(users: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per account or post author: posts, flagged posts, and the tag (set when any
    post is flagged, otherwise the stored tag)."""
    per_author = flagged.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"),
                                                F.count_if("flagged").alias("flagged_posts"))
    joined = users.select("user_id", "tagged").join(per_author, "user_id", "full")
    n = F.coalesce("flagged_posts", F.lit(0)).cast("long")
    return joined.select("user_id", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                         n.alias("flagged_posts"),
                         F.when(n > 0, F.lit(True)).otherwise(F.col("tagged")).alias("tagged"))
