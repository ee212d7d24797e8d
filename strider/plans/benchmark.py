"""Jobs over the pre-windowed benchmark set: assembly, dictionary, long-form features, raw
signal statistics and features, conversion to samples, feature profiles and selection,
label encoding, stratified split and folds, and standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strider.operators import profile as P
from strider.operators import selection as SEL
from strider.session import storage_path
from strider.sources import har as H

N_SELECTED = 50
SEED = 42
TEST_SHARE = 0.2
N_FOLDS = 5


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dictionary_scan(H.read_feature_names(spark, tables_dir))


def assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows with decoded labels, validity and sampling facts (and features)."""
    return H.assemble(H.read_windows(spark, tables_dir), H.read_activity_codes(spark, tables_dir),
                      H.read_feature_names(spark, tables_dir))


def benchmark_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows usable for modelling: the full feature count and a known activity."""
    return assembled(spark, tables_dir).filter(F.col("valid") & F.col("activity").isNotNull())


def benchmark_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling rows in long form ``(row_id, feature_index, column_name, value,
    label, dataset_split)``."""
    rows = benchmark_rows(spark, tables_dir)
    long = H.feature_matrix(rows.select("window_row", "features"), dictionary(spark, tables_dir))
    meta = rows.select("window_row", F.col("activity").alias("label"), "dataset_split")
    return long.join(meta, "window_row").withColumnRenamed("window_row", "row_id")


def har_dictionary_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary(spark, tables_dir)


def har_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble the benchmark table, write it, and write rows whose feature count differs
    from the dictionary to a quarantine table beside it."""
    rows = assembled(spark, tables_dir)
    base = storage_path(spark, "benchmark", tables_dir)
    rows.filter(F.col("valid")).write.mode("overwrite").parquet(base + "/windows")
    rows.filter(~F.col("valid")).write.mode("overwrite").parquet(base + "/quarantine")
    return rows.drop("features")


def har_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.feature_matrix(H.read_windows(spark, tables_dir), dictionary(spark, tables_dir))


def har_signal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.signal_stats(H.read_signals(spark, tables_dir))


def har_signal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.signal_features(H.read_signals(spark, tables_dir))


def har_to_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.to_samples(assembled(spark, tables_dir), H.read_feature_names(spark, tables_dir))


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.feature_profile(benchmark_long(spark, tables_dir))


def select_by_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = SEL.top_features(feature_profile(spark, tables_dir), "var", N_SELECTED,
                           "feature_index")
    return top.select("rank", "feature_index", "column_name", "var")


def feature_family_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.family_profile(feature_profile(spark, tables_dir))


def feature_mutual_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SEL.mutual_information(benchmark_long(spark, tables_dir))


def select_by_mutual_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = SEL.top_features(feature_mutual_info(spark, tables_dir), "mi", N_SELECTED,
                           "column_name")
    return top.select("rank", "feature_index", "column_name", "mi")


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation among the features with index 1 to 20, in one aggregate."""
    names = dictionary(spark, tables_dir).filter(F.col("feature_index") <= 20).orderBy(
        "feature_index").collect()
    rows = benchmark_rows(spark, tables_dir)
    wide = rows.select(*[F.get("features", F.lit(r.feature_index - 1)).alias(r.column_name)
                         for r in names])
    return P.correlation_matrix(wide, [r.column_name for r in names])


def select_uncorrelated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy pick of high-variance features not strongly correlated with one already
    chosen. The correlation matrix is one distributed pass (MLlib); only the d × d matrix
    and the d variances reach the driver for the greedy pass."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    profile = feature_profile(spark, tables_dir).orderBy("feature_index").collect()
    order = [r.feature_index for r in profile]
    rows = benchmark_rows(spark, tables_dir)
    vec = rows.select(array_to_vector(F.array(*[F.get("features", F.lit(i - 1))
                                                for i in order])).alias("v"))
    corr = Correlation.corr(vec, "v", "pearson").first()[0].toArray().tolist()
    chosen = SEL.greedy_uncorrelated([(r.feature_index, r.column_name, r.var) for r in profile],
                                     corr, N_SELECTED)
    return spark.createDataFrame(chosen, "pick int, feature_index int, column_name string, "
                                         "var double")


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity label of the modelling rows with its 0-based index in code-point
    order."""
    from pyspark.sql import Window

    labels = benchmark_rows(spark, tables_dir).select(F.col("activity").alias("label")).distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1)
                         .cast("int").alias("label_index"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = benchmark_rows(spark, tables_dir).select("window_row", F.col("activity"))
    return SEL.stratified_split(rows, "activity", "window_row", TEST_SHARE, SEED)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = stratified_split(spark, tables_dir).filter(F.col("split") == "train")
    return SEL.stratified_folds(train, "label", "window_row", N_FOLDS, SEED)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = benchmark_long(spark, tables_dir)
    return SEL.standardize(long, F.col("dataset_split") == "train").withColumnRenamed(
        "row_id", "window_row")
