"""Encode numeric and categorical columns as named model features, pooling rare levels.

The feature vector holds the unscaled numeric features first. Each categorical column follows,
with its frequent levels in code point order and one slot shared by its rare levels. No level is
dropped. Levels unseen in training set no slot, so the vocabulary must also store the rare levels.

Industry codes are free text with unbounded cardinality. The vocabulary is therefore a DataFrame
that is indexed in Spark and joined to the data; only per-column sizes are collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.literals import array_literal, create_local_df
from ratelens.operators.lookup import SizedLookup, join_lookup, estimate_row_bytes
from ratelens.operators.ranking import add_row_number_and_observe
from ratelens.operators.union import union_by_name
from ratelens.settings import FeatureSet

POOLED_LEVEL = "infrequent"


@dataclass(frozen=True)
class Category:
    """A categorical column's slot range and its lookup from `level` to `feature` and `slot`."""

    levels: SizedLookup
    slots: range
    n_frequent: int


def count_levels(
    df: DataFrame, categorical_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count the rows matching each named condition, per `column_name` and `level`."""
    levels = F.array(*(F.col(name).cast("string") for name in categorical_cols)).cast(
        "array<string>"
    )
    flags = (condition.alias(name) for name, condition in conditions.items())
    return (
        df.select(F.posexplode(levels).alias("place", "level"), *flags)
        .filter("level IS NOT NULL")
        .groupBy("place", "level")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
        .withColumn(
            "column_name", F.get(array_literal(categorical_cols, "string"), "place")
        )
    )


class PooledEncoder(Estimator["Encoding"]):
    """Estimator that fits an `Encoding` for all categorical columns in a single pass."""

    def __init__(self, features: FeatureSet) -> None:
        super().__init__()
        self.features = features

    def _fit(self, dataset: DataFrame) -> Encoding:
        counts_df = count_levels(
            dataset, self.features.categorical, n_train=F.lit(True)
        )
        return self.fit_counts(counts_df)

    def fit_counts(self, counts_df: DataFrame) -> Encoding:
        """Fit an encoding from `count_levels` output that has an `n_train` column."""
        feature_sql = (
            f"concat('cat__', column_name, '_', if(is_rare, '{POOLED_LEVEL}', level))"
        )
        vocab_df = counts_df.withColumn(
            "is_rare", F.col("n_train") < self.features.min_frequency
        )
        vocab_df = vocab_df.withColumn(
            "feature", F.expr(f"if(n_train > 0, {feature_sql}, NULL)")
        )
        sizes = {}
        for col_idx, name in enumerate(self.features.categorical):
            sizes[f"{name}_frequent"] = F.expr(
                f"count_if(place = {col_idx} AND NOT is_rare)"
            )
            sizes[f"{name}_seen"] = F.expr(
                f"count_if(place = {col_idx} AND n_train > 0)"
            )
            sizes[f"{name}_bytes"] = F.sum(
                F.when(F.col("place") == col_idx, estimate_row_bytes(vocab_df))
            )
        sort_cols = ["is_rare", "place", "level"]
        return Encoding(
            self.features,
            *add_row_number_and_observe(vocab_df, sort_cols, "position", **sizes),
        )


class Encoding(Model, MLWritable, MLReadable["Encoding"]):
    """A fitted feature encoding. As a pipeline stage it adds the MLlib vector column `features`."""

    def __init__(
        self, features: FeatureSet, vocabulary: DataFrame, sizes: Mapping
    ) -> None:
        """`vocabulary` holds a 1-based `position` across the frequent levels of all columns."""
        self.features = features
        self.vocabulary = vocabulary
        self.sizes = dict(sizes)
        self.categories: dict[str, Category] = {}
        self.n_inputs = slot_offset = len(features.numeric)
        for col_idx, name in enumerate(features.categorical):
            n_frequent = sizes[f"{name}_frequent"]
            pooled_slot = self.n_inputs + n_frequent
            has_rare = sizes[f"{name}_seen"] > n_frequent
            slot_sql = f"if(is_rare, {pooled_slot}, int(position) - 1 + {slot_offset})"
            levels = SizedLookup(vocabulary, sizes[f"{name}_bytes"] or 0).part(
                "*",
                f"if(n_train > 0, {slot_sql}, NULL) AS slot",
                where=f"place = {col_idx}",
            )
            slots = range(self.n_inputs, pooled_slot + has_rare)
            self.categories[name] = Category(levels, slots, n_frequent)
            self.n_inputs = slots.stop
            slot_offset = slot_offset + has_rare
        super().__init__()

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the numeric features as `numbers`, and each categorical column's active feature.

        `slots` holds the active indices and `ones` their names, with nulls for unseen levels.
        """
        slot_cols, name_cols = (
            [f"_{name}_{suffix}" for name in self.categories]
            for suffix in ("slot", "one")
        )
        for (name, category), slot_col, name_col in zip(
            self.categories.items(), slot_cols, name_cols
        ):
            columns = (
                f"level AS {name}",
                f"slot AS {slot_col}",
                f"feature AS {name_col}",
                "n_train AS _n",
            )
            df = join_lookup(
                df, category.levels.part(*columns), [name], group_size="_n"
            )
        return df.withColumns(
            {
                "numbers": F.array(*self.features.numeric).cast("array<double>"),
                "slots": F.array(*slot_cols).cast("array<int>"),
                "ones": F.array(*name_cols).cast("array<string>"),
            }
        ).drop(*slot_cols, *name_cols)

    def inputs(self) -> DataFrame:
        """Return the index (`slot`) and name (`feature`) of every encoded feature."""
        names = enumerate(f"num__{name}" for name in self.features.numeric)
        numeric_df = create_local_df(
            self.vocabulary.sparkSession, names, "slot int, feature string"
        )
        one_hot_dfs = (
            category.levels.table.select("slot", "feature")
            for category in self.categories.values()
        )
        return union_by_name([numeric_df, *one_hot_dfs]).dropna().distinct()

    def one_input_per_name(self) -> Encoding:
        """Return a copy in which a level equal to `POOLED_LEVEL` shares the pooled slot."""
        merged = self.copy()
        merged.categories = dict(self.categories)
        for name, category in self.categories.items():
            if len(category.slots) > category.n_frequent:
                slot_sql = (
                    f"if(level = '{POOLED_LEVEL}', {category.slots[-1]}, slot) AS slot"
                )
                levels = category.levels.part("level", "n_train", "feature", slot_sql)
                merged.categories[name] = replace(category, levels=levels)
        return merged

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Unseen levels take one index past the last slot, which the one-hot encoder drops.
        indexed_df = self.with_slots(dataset)
        index_cols = [f"_{name}_index" for name in self.categories]
        vector_cols = [f"_{name}_vector" for name in self.categories]
        for col_idx, category in enumerate(self.categories.values()):
            size = len(category.slots)
            index = F.expr(
                f"coalesce(slots[{col_idx}] - {category.slots.start}, {size})"
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            indexed_df = indexed_df.select(
                "*", index.alias(index_cols[col_idx], metadata=metadata)
            )
        if index_cols:
            encoder = OneHotEncoder(
                inputCols=index_cols, outputCols=vector_cols, dropLast=True
            )
            indexed_df = encoder.fit(indexed_df).transform(indexed_df)
        assembler = VectorAssembler(
            inputCols=[*self.features.numeric, *vector_cols], outputCol="features"
        )
        return assembler.transform(indexed_df).drop(*index_cols, *vector_cols)

    def write(self) -> MLWriter:
        return _EncodingWriter(self)

    @classmethod
    def read(cls) -> MLReader[Encoding]:
        return _EncodingReader()


class _EncodingWriter(MLWriter):
    def __init__(self, encoding: Encoding) -> None:
        super().__init__()
        self.encoding = encoding

    def saveImpl(self, path: str) -> None:
        encoding = self.encoding
        metadata = {"features": asdict(encoding.features), "sizes": encoding.sizes}
        DefaultParamsWriter.saveMetadata(
            encoding, path, self.sparkSession, extraMetadata=metadata
        )
        encoding.vocabulary.write.parquet(f"{path}/vocabulary")


class _EncodingReader(MLReader[Encoding]):
    def load(self, path: str) -> Encoding:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        columns = {
            kind: tuple(metadata["features"][kind])
            for kind in ("numeric", "categorical")
        }
        features = FeatureSet(**metadata["features"] | columns)
        return Encoding(
            features, spark.read.parquet(f"{path}/vocabulary"), metadata["sizes"]
        )


def describe_rows(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add each row's numeric features and the names and indices of its active one-hot features."""
    compacted_cols = {name: F.array_compact(name) for name in ("slots", "ones")}
    return encoding.with_slots(df).withColumns(
        {**compacted_cols, "n_features": F.lit(encoding.n_inputs)}
    )


def describe_levels(df: DataFrame, is_new: Column, features: FeatureSet) -> DataFrame:
    """Fit the vocabulary on rows that are not new, and return each level's counts and encoding."""
    counts_df = count_levels(df, features.categorical, n_train=~is_new, n_new=is_new)
    columns = ("column_name", "level", "n_train", "n_new", "feature")
    return union_by_name(
        category.levels.table.selectExpr(
            *columns, f"slot - {category.slots.start} AS slot"
        )
        for category in PooledEncoder(features)
        .fit_counts(counts_df)
        .categories.values()
    )
