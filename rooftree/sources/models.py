"""The model store: ``forest_models`` has one row per forest, ``forest_trees`` one per tree.

``forest_figures`` and ``forest_status_codes`` hold each forest's fitted preprocessing state.
"""

from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.forest.nodes import NODES_TYPE
from rooftree.operators.features import Preprocessing
from rooftree.session import run_in_parallel, written
from rooftree.sources.tables import Target, read_table

MODELS, TREES = "forest_models", "forest_trees"
FIGURES = "forest_figures"
CODES = "forest_status_codes"


class NoModelError(LookupError):
    def __init__(self, folder: str, artifact: str = "trained model"):
        super().__init__(
            f"There is no {artifact} in {folder}; run a training job first."
        )


def load_all_trees(spark: SparkSession, folder: str, table: str = TREES) -> DataFrame:
    try:
        return read_table(spark, folder, table)
    except FileNotFoundError as exc:
        raise NoModelError(folder) from exc


def load_latest_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trees of the forest with the highest ``model_id``."""
    trees = load_all_trees(spark, folder)
    (latest_id,) = trees.agg(F.max("model_id")).first()
    if latest_id is None:
        raise NoModelError(folder)
    return trees.where(F.col("model_id") == latest_id)


def load_preprocessing(
    spark: SparkSession, folder: str, model_id: int
) -> Preprocessing:
    """Load the preprocessing state fitted when the given model was trained."""
    tables = _read_existing_tables(spark, folder, FIGURES, CODES).values()
    model_tables = [
        df.where(F.col("model_id") == model_id).drop("model_id") for df in tables
    ]
    if len(model_tables) < 2 or any(df.isEmpty() for df in model_tables):
        raise NoModelError(folder, f"fitted preprocessing for model {model_id}")
    return Preprocessing.of(*model_tables)


def build_model_entry(
    spark: SparkSession,
    folder: str,
    trees: DataFrame,
    feature_names: Sequence[str],
    n_train: int,
    preprocessing: Preprocessing | None = None,
) -> dict[str, DataFrame]:
    """Build the rows, keyed by table, that add ``trees`` as the latest forest in ``folder``."""
    next_ids = {"model_id": 1, "tree_id": 0}
    for df in _read_existing_tables(spark, folder).values():
        id_columns = [name for name in next_ids if name in df.columns]
        for name, max_id in zip(id_columns, df.agg(*map(F.max, id_columns)).first()):
            next_ids[name] = max(next_ids[name], 0 if max_id is None else max_id + 1)

    model_id = F.lit(next_ids["model_id"]).cast("bigint").alias("model_id")
    tree_id = (F.col("tree_id").cast("bigint") + next_ids["tree_id"]).alias("tree_id")
    count_type = "int" if n_train < 2**30 else "bigint"
    nodes = F.col("nodes").cast(NODES_TYPE.replace("bigint", count_type))
    metadata_columns = F.current_timestamp().alias("live_from"), F.lit(
        list(feature_names)
    ).alias("feature_names")
    preprocessing_tables = (
        {FIGURES: preprocessing.figures(), CODES: preprocessing.codes()}
        if preprocessing
        else {}
    )
    return {
        **{name: df.select(model_id, "*") for name, df in preprocessing_tables.items()},
        TREES: trees.select(tree_id, model_id, nodes),
        MODELS: spark.range(0, 1, 1, 1).select(model_id, *metadata_columns),
    }


def save_forest(
    target: Target,
    trees: DataFrame,
    feature_names: Sequence[str],
    n_train: int,
    preprocessing: Preprocessing | None = None,
    job: str | None = None,
) -> DataFrame:
    """Save a forest as the latest model and return its trees, read back from storage.

    The preprocessing state is written first, then the trees are committed atomically, and then the
    model goes live. Existing forests are preserved, so they remain usable if the save fails at any
    point, and past requests can be replayed. Only those saved under the same ``job`` are removed
    afterwards.
    """
    existing_tables = _read_existing_tables(target.spark, target.folder)
    entry = build_model_entry(
        target.spark, target.folder, trees, feature_names, n_train, preprocessing
    )

    def append_to_table(name: str) -> None:
        # All files in a table must share a schema, and very large forests use bigint counts.
        if (
            name in existing_tables
            and existing_tables[name].dtypes != entry[name].dtypes
        ):
            entry[name] = written(entry[name])
            target.write(
                name,
                existing_tables[name].unionByName(
                    entry[name], allowMissingColumns=True
                ),
            )
        else:
            entry[name] = target.table(name).append(entry[name])

    if preprocessing:
        run_in_parallel(
            target.spark,
            lambda: append_to_table(FIGURES),
            lambda: append_to_table(CODES),
        )
    append_to_table(TREES)
    append_to_table(MODELS)
    if job:
        _replace_recorded_forest(
            target, f"{job}_model", entry[MODELS].select("model_id")
        )
    return entry[TREES]


def copy_store(folder: str, target: Target, entry: dict[str, DataFrame]) -> None:
    """Overwrite the target's model store with the one in ``folder`` plus the rows in ``entry``."""
    source_tables = _read_existing_tables(target.spark, folder)
    stale_tables = _read_existing_tables(target.spark, target.folder, FIGURES, CODES)
    for name in (FIGURES, CODES, TREES, MODELS):
        dfs = [tables[name] for tables in (source_tables, entry) if name in tables]
        if dfs or name in stale_tables:
            target.write(
                name,
                reduce(DataFrame.unionByName, dfs or [stale_tables[name].limit(0)]),
            )


def _replace_recorded_forest(
    target: Target, pointer_table: str, new_id_df: DataFrame
) -> None:
    """Remove the forest referenced by ``pointer_table`` and record the new model ID there."""
    if target.table(pointer_table).exists():
        (old_id,) = target.table(pointer_table).read().first()
        for name, df in _read_existing_tables(target.spark, target.folder).items():
            target.write(name, df.where(F.col("model_id") != old_id))
    target.write(pointer_table, new_id_df)


def _read_existing_tables(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables (all model store tables by default), skipping any that are missing."""
    tables = {}
    for name in names or (MODELS, TREES, FIGURES, CODES):
        with suppress(FileNotFoundError):
            tables[name] = read_table(spark, folder, name)
    return tables
