"""Learning product categories from labelled product names (Spark ML).

Product names follow "type word, brand, colour, size, article" in Russian,
Romanian and English, with stray case, white space and ё/е variants. Names are
normalised (lower case, ё → е, white space collapsed), split into words, and
each word also contributes its first four letters as a stem, so inflected and
abbreviated forms share features. A multinomial naive Bayes model on hashed
term frequencies (IDF-weighted) is trained on products whose stored category is a taxonomy label,
weighted by the stored confidence (labels may be wrong). Everything runs in
Spark ML; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import labels as L

NUM_FEATURES = 1 << 18


def normalized_name(name: Column) -> Column:
    n = F.lower(F.translate(name, "Ёё", "Ее"))
    n = F.regexp_replace(n, r"[\s\x{00A0}]+", " ")
    return F.trim(n)


def name_terms(name: Column) -> Column:
    """Words of the normalised name, their four-letter stems, and the leading
    word (the product type) tagged by position."""
    words = F.filter(F.split(normalized_name(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda w: F.length(w) > 0)
    letters = F.filter(words, lambda w: w.rlike(r"^\p{L}"))
    stems = F.transform(letters, lambda w: F.concat(F.lit("~"), F.substring(w, 1, 4)))
    lead = F.slice(letters, 1, 1)
    lead_tags = F.concat(F.transform(lead, lambda w: F.concat(F.lit("^"), w)),
                         F.transform(lead, lambda w: F.concat(F.lit("^~"), F.substring(w, 1, 4))))
    return F.concat(words, stems, lead_tags)


def labelled_products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("category").isin(L.TAXONOMY) & F.col("name").isNotNull())


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("terms", name_terms(F.col("name")))


def fit_category_model(products: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    train = _features(labelled_products(products)).withColumn(
        "weight", F.coalesce(F.col("category_confidence").cast("double"), F.lit(1.0)))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", smoothing=smoothing,
                   modelType="multinomial"),
    ])
    return pipe.fit(train)


def predict_categories(model: PipelineModel, products: DataFrame) -> DataFrame:
    """tenant_id, product_id, predicted category and its posterior probability."""
    labels = model.stages[0].labels
    scored = model.transform(_features(products))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    out = back.transform(scored)
    return out.select("tenant_id", F.col("id").alias("product_id"), F.col("predicted").alias("category"),
                      F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))


def product_category_model(products: DataFrame) -> DataFrame:
    """Predicted categories for products with a NULL or empty category and a name."""
    model = fit_category_model(products)
    todo = products.filter((F.col("category").isNull() | (F.col("category") == "")) & F.col("name").isNotNull())
    return predict_categories(model, todo)


def holdout_accuracy(products: DataFrame, holdout: Column) -> float:
    """Share of held-out labelled products whose stored category is predicted,
    training on the other labelled products only."""
    lab = labelled_products(products)
    model = fit_category_model(lab.filter(~holdout))
    test = lab.filter(holdout)
    pred = predict_categories(model, test).withColumnRenamed("category", "predicted")
    j = test.select("tenant_id", F.col("id").alias("product_id"), "category").join(pred, ["tenant_id", "product_id"])
    row = j.agg(F.avg((F.col("category") == F.col("predicted")).cast("double")).alias("acc"),
                F.count(F.lit(1)).alias("n")).first()
    return float(row["acc"] or 0.0), int(row["n"])
