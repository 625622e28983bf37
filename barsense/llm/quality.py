"""Score texts for quality by a sparse ensemble of readable rules."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsense.llm.common import saved
from barsense.sources.tables import read_table

#: What the rules look at.
FEATURES = ["n_words", "word_length", "line_words", "distinct_words", "repeated_words", "capitals", "digits", "signs", "bars"]

#: A rule: (place in FEATURES, threshold, whether the value is above it) for each of its conditions.
Rule = tuple[tuple[int, float, bool], ...]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the FEATURES of each text; an empty text has 0 everywhere."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "").alias("words"))
    count, length = F.greatest(F.size("words"), F.lit(1)), F.greatest(F.length("text"), F.lit(1))
    again = F.filter("words", lambda x, i: (i > 0) & (x == F.get("words", i - 1)))
    share = lambda pattern: F.regexp_count("text", F.lit(pattern)) / length
    values = {
        "n_words": F.size("words"),
        "word_length": F.length("text") / count,
        "line_words": F.size("words") / (F.regexp_count("text", F.lit("\\n")) + 1),
        "distinct_words": F.size(F.array_distinct("words")) / count,
        "repeated_words": F.size(again) / count,
        "capitals": share("\\p{Lu}"),
        "digits": share("\\p{Nd}"),
        "signs": share("[^\\p{L}\\p{N}\\s]"),
        "bars": share("\\|"),
    }
    return rows.select("doc_id", *[values[x].cast("double").alias(x) for x in FEATURES])


def _paths(node, above: Rule = ()) -> list[Rule]:
    """The conditions on the way to every node below ``node`` of a fitted tree."""
    if node.getClass().getSimpleName() == "LeafNode":
        return [above] if above else []
    split = node.split()
    ways = [(node.leftChild(), False), (node.rightChild(), True)]
    return ([above] if above else []) + [rule for child, over in ways for rule in _paths(child, (*above, (split.featureIndex(), split.threshold(), over)))]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for feature, threshold, over in rule:
        value = F.col(FEATURES[feature])
        out &= value > threshold if over else value <= threshold
    return out.cast("double")


def fit_rules(examples: DataFrame, trees: int = 15, depth: int = 3, penalty: float = 0.002) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules that predict ``label`` from the FEATURES.

    Every path in a few boosted trees is a rule; a lasso-penalised logistic regression weighs them and drops most.
    With labels of one kind there are no rules, and without labels the intercept is 0.
    """
    classes = {row.label: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(classes) < 2:
        return {0: -5.0, 1: 5.0}.get(next(iter(classes), None), 0.0), []
    data = examples.select(F.col("label").cast("double").alias("label"), array_to_vector(F.array(*FEATURES)).alias("features"), *FEATURES)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=3).fit(data)
    rules = [*dict.fromkeys(rule for tree in model.trees for rule in _paths(tree._call_java("rootNode")))]
    if not rules:
        return 0.0, []
    held = data.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("rules"))
    fitted = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(held)
    return fitted.intercept, [(rule, float(x)) for rule, x in zip(rules, fitted.coefficients.toArray(), strict=True) if x]


def score_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) for quality, as ``labels`` (``doc_id``, ``quality``) marks some of them.

    Returns ``doc_id`` and ``score`` (0 to 1) for each row.  At most ``max_examples`` labelled documents, by a hash of
    their ids, are learnt from.  The rules become one Spark expression over the text's statistics.

    A null or empty text is scored by its statistics, which are 0.  Null labels are ignored; of repeated ones the
    highest counts.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "quality")
    examples = saved(with_statistics(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).join(chosen, "doc_id"), "quality")
    intercept, rules = fit_rules(examples)
    total = F.lit(intercept)
    for rule, weight in rules:
        total += weight * _holds(rule)
    return with_statistics(docs).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def held_out_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt without the labels of a fifth of them by the checksum of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
