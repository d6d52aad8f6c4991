"""Training of implicit-feedback factor models with alternating least squares (ALS).

Plays are rows of ``user_id, artist_id, play_count``. Rows of the same pair are separate
observations: two rows with 2 and 3 plays do not give the same model as one row with 5.

Three solvers are available for the same equations:

* ``"mllib"`` is Spark's built-in single-precision solver. It only supports 32-bit ids, and a
  single task holds all plays of an id.
* ``"sums"`` uses double precision, supports 64-bit ids, and distributes hot keys across all
  tasks (``als_blocks``).
* ``"compact"`` is ``"sums"`` with half the shuffle volume: like MLlib, it shuffles vectors in
  single precision and solves in double.

Only ``"auto"`` selects by input size: MLlib, whose stages start faster, for small inputs, and
``"compact"``, which shuffles less, for large ones. The two use different random initializations.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tunegrove.functions.chance import DEFAULT_SEED, uniform
from tunegrove.operators.als_blocks import (
    MAIL,
    PACKETS,
    RESULTS,
    VECTORS,
    BlockSolver,
    unpack_results,
)
from tunegrove.operators.factors import FactorModel
from tunegrove.operators.joins import lookup, union_all
from tunegrove.operators.least_squares import LeastSquares
from tunegrove.session import (
    run_concurrently,
    cut_plan,
    release_lineage,
    release_shuffles,
    create_small_table,
    store_and_release,
    task_count,
)
from tunegrove.sources.scratch import (
    IterationStateStore,
    checkpoint_folder,
    materialize,
    materialize_with_count,
    scratch_path,
    scratch_scope,
    write_table,
)

ID_COLUMNS = ("user_id", "artist_id")
SOLVERS = MLLIB, SUMS, COMPACT, AUTO = "mllib", "sums", "compact", "auto"
# Maximum number of play rows for which ``AUTO`` selects MLlib.
MLLIB_PLAYS_THRESHOLD = 1_000_000
MLLIB_ID_RANGE = range(-(2**31), 2**31)
# An id is a hot key if its pairs would exceed this fraction of a block's pairs.
HOT_KEY_FRACTION = 1 / 16
# Checkpoint interval for the vectors, which bounds the recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 4
# Maximum pairs per block (bounds task memory) and per partition, whose blocks share messages.
BLOCK_PAIRS = {"float64": 800_000, "float32": 2_000_000}
PAIRS_PER_PARTITION = 8_000_000
# Maximum pairs per block in a long series of fits, where runtime matters more than task memory.
LARGE_BLOCK_PAIRS = 4_000_000
# At or above this pair count, blocks share messages in groups of ``NUM_LANES``, or more if full.
SHARED_MAIL_PAIRS = 1_000_000
NUM_LANES = 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``alpha`` is the confidence that each play adds."""

    factor_count: int
    reg_param: float
    alpha: float
    iterations: int

    def __post_init__(self):
        if min(self.factor_count, self.iterations) < 1:
            raise ValueError("Training needs at least one factor and one iteration")

    @property
    def equations(self) -> LeastSquares:
        return LeastSquares(self.factor_count, self.reg_param, self.alpha)


# Presets for data exploration and for production.
QUICK_SETTINGS = AlsSettings(factor_count=10, reg_param=0.01, alpha=1.0, iterations=5)
TUNED_SETTINGS = AlsSettings(factor_count=10, reg_param=1.0, alpha=40.0, iterations=20)


def get_tasks_per_fit(spark: SparkSession, plays: int, fits: int) -> int:
    """Return the task count for each of ``fits`` concurrent fits on ``plays`` rows."""
    return task_count(
        spark, plays, fewest_rows=60_000, most_rows=5_000_000, actions=fits
    )


class AlsTrainer:
    """Materializes and counts the plays once, for any number of fits with one ``solver``."""

    def __init__(self, plays: DataFrame, solver: str = MLLIB):
        if solver not in SOLVERS:
            raise ValueError(f"The solver is one of {SOLVERS}, not {solver!r}")
        self.plays = materialize(plays)
        self.solver = solver
        overflows_int32 = (least(*ID_COLUMNS) < MLLIB_ID_RANGE[0]) | (
            greatest(*ID_COLUMNS) > MLLIB_ID_RANGE[-1]
        )
        self.rows, overflow_count = self.plays.agg(
            count("*"), count_if(overflows_int32)
        ).first()
        if overflow_count and solver == MLLIB:
            raise ValueError(
                f"{overflow_count} plays have ids beyond 32 bits; use the solver {SUMS!r}"
            )
        if solver == AUTO:
            self.solver = (
                COMPACT
                if overflow_count or self.rows > MLLIB_PLAYS_THRESHOLD
                else MLLIB
            )

    def tasks(self, fits: int) -> int:
        """Return the task count for each of ``fits`` concurrent fits."""
        return get_tasks_per_fit(self.plays.sparkSession, self.rows, fits)

    def fit(
        self,
        settings: AlsSettings,
        seed: int = DEFAULT_SEED,
        fits: int = 1,
        **layout: int,
    ) -> FactorModel:
        """Train from a random initialization, as one of ``fits`` concurrent fits.

        The model is backed by materialized tables, and nothing is left cached. If MLlib fails on
        a singular matrix caused by sparse data, this logs a warning and falls back to ``"sums"``.
        ``layout`` may set ``block_pairs`` for ``train_warm_start``.
        """
        if not self.rows:
            null_features = lit(None).cast("array<double>").alias("features")
            tables = (self.plays.select(id_col, null_features) for id_col in ID_COLUMNS)
            return FactorModel(*tables, settings.factor_count)
        if self.solver == MLLIB:
            try:
                return self._fit_mllib(settings, seed, self.tasks(fits))
            except Py4JJavaError as error:
                if "SingularMatrixException" not in str(error):
                    raise
                _log.warning(
                    "MLlib met a singular matrix; training again with the solver %r",
                    SUMS,
                )
        random_values = [
            uniform(seed, f"start {i}", "artist_id")
            for i in range(settings.factor_count)
        ]
        artists = self.plays.select("artist_id").distinct()
        initial_factors = artists.withColumn(
            "features", array(*(x - 0.5 for x in random_values))
        )
        precision = "float32" if self.solver == COMPACT else "float64"
        return train_warm_start(
            self.plays, initial_factors, settings, fits, precision, **layout
        )

    def _fit_mllib(
        self, settings: AlsSettings, seed: int, num_blocks: int
    ) -> FactorModel:
        spark = self.plays.sparkSession
        checkpoint_folder(spark)
        model = ALS(
            implicitPrefs=True,
            rank=settings.factor_count,
            regParam=settings.reg_param,
            alpha=settings.alpha,
            maxIter=settings.iterations,
            seed=seed,
            userCol="user_id",
            itemCol="artist_id",
            ratingCol="play_count",
            numUserBlocks=num_blocks,
            numItemBlocks=num_blocks,
            checkpointInterval=ITERATIONS_PER_CHECKPOINT,
        ).fit(self.plays)
        cached = [
            factors.selectExpr(f"bigint(id) AS {id_col}", "features")
            for id_col, factors in zip(
                ID_COLUMNS, (model.userFactors, model.itemFactors)
            )
        ]
        try:
            materialized = run_concurrently(
                spark, [partial(materialize, df) for df in cached]
            )
        finally:
            release_lineage(*cached)
        return FactorModel(*materialized, settings.factor_count)


def train_warm_start(
    plays: DataFrame,
    start: DataFrame,
    settings: AlsSettings,
    fits: int = 1,
    precision: str = "float64",
    block_pairs: int | None = None,
) -> FactorModel:
    """Train with partial sums from the artist vectors in ``start``; missing ones start at zero.

    Each iteration solves all users and then all artists. Only ids with plays are included. Pairs
    are partitioned into blocks once, so a half-iteration is one stage that shuffles only vectors,
    in the given ``precision``. Large fits delete those shuffle files after the next checkpoint.

    A vector is replicated to every block that needs it. Raising ``block_pairs``, the target pairs
    per block, therefore reduces replication at the cost of larger tasks. The model is unaffected.
    """
    spark = plays.sparkSession
    paths = [scratch_path(spark) for _ in ID_COLUMNS]
    with scratch_scope(spark):
        pairs, num_pairs = materialize_with_count(settings.equations.weigh(plays))
        pairs_per_lane = block_pairs or PAIRS_PER_PARTITION // NUM_LANES
        num_blocks = task_count(
            spark, num_pairs, 50_000, most_rows=pairs_per_lane, actions=fits
        )
        # With a single partition, Spark would run all lanes in one task.
        min_partitions = (
            min(num_blocks, 2) if num_pairs >= SHARED_MAIL_PAIRS else num_blocks
        )
        num_partitions = max(min_partitions, math.ceil(num_blocks / NUM_LANES))
        num_lanes = math.ceil(
            max(num_blocks, num_pairs / (block_pairs or BLOCK_PAIRS[precision]))
            / num_partitions
        )
        solver = BlockSolver(
            num_partitions * num_lanes,
            settings.factor_count,
            settings.reg_param,
            num_lanes,
            precision,
        )
        hot_key_jobs = [
            partial(_find_hot_keys, pairs, key, num_pairs / solver.blocks)
            for key in ID_COLUMNS
        ]
        hot_keys = dict(zip(ID_COLUMNS, run_concurrently(spark, hot_key_jobs)))
        block_jobs = [
            partial(_build_blocks, pairs, hot_keys, solver, *keys)
            for keys in (ID_COLUMNS, ID_COLUMNS[::-1])
        ]
        block_dfs = run_concurrently(spark, block_jobs)
        lineages = run_concurrently(
            spark, [partial(cut_plan, block_df) for block_df in block_dfs]
        )
        try:
            factors = _alternate(*block_dfs, start, solver, settings.iterations)
        finally:
            for block_df, lineage in zip(block_dfs, lineages):
                block_df.unpersist()
                release_shuffles(lineage)
        tables = [
            write_table(vectors.withColumnRenamed("id", id_col), path)
            for id_col, vectors, path in zip(ID_COLUMNS, factors, paths)
        ]
    return FactorModel(*tables, settings.factor_count)


def _hash_to_block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(col(key).cast("bigint")), num_blocks).cast("int")


def _find_hot_keys(pairs: DataFrame, key: str, block_pairs: float) -> list[int]:
    """Collect the hot keys, of which there are at most ``1 / HOT_KEY_FRACTION`` per block."""
    hot_key_counts = (
        pairs.groupBy(key).count().where(col("count") > HOT_KEY_FRACTION * block_pairs)
    )
    return [row[key] for row in hot_key_counts.collect()]


def _build_blocks(
    pairs: DataFrame,
    heavy: dict[str, list[int]],
    solver: BlockSolver,
    key: str,
    other_key: str,
) -> DataFrame:
    """Build the user or artist blocks, caching each in the partition that receives its messages."""
    df = pairs.withColumns({"id": col(key), "other": col(other_key)})
    for id_col, flag_col in ((key, "is_heavy"), (other_key, "other_is_heavy")):
        df = df.withColumn(flag_col, col(id_col).isin(heavy[id_col]))
    block_input = df.where("NOT is_heavy OR other_is_heavy").drop(
        key, other_key, "reports"
    )
    placeholders = create_small_table(pairs.sparkSession, zip(heavy[key]), "id bigint")
    placeholders = placeholders.withColumn("is_heavy", lit(True))
    block_input = (
        block_input.unionByName(placeholders, allowMissingColumns=True)
        .fillna(0)
        .fillna(False)
    )
    block_cols = {
        "block": _hash_to_block("id", solver.blocks),
        "other_block": _hash_to_block("other", solver.blocks),
    }

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return solver.deal(batches)

    def pack_block(packets: pa.Table) -> pa.Table:
        return solver.pack(packets)

    packets = block_input.withColumns(block_cols).mapInArrow(split_by_block, PACKETS)
    partitioned = packets.repartitionById(solver.blocks, "block")
    packed = store_and_release(
        partitioned.groupBy("block").applyInArrow(pack_block, PACKETS), materialize
    )
    block_id = col("block")
    routing_cols = {
        "lane": floor(block_id / solver.addresses),
        "block": block_id % solver.addresses,
    }
    return (
        packed.withColumns(routing_cols)
        .repartitionById(solver.addresses, "block")
        .persist()
    )


def _filter_messages_for_lane(messages: DataFrame, lane: int) -> DataFrame:
    """Remove the vectors that only the partition's other lanes need from each message."""
    lane_predicate = f"(parcel, no) -> (readers[no] & {1 << lane}) != 0"
    payload_exprs = [
        f"filter({name}, {lane_predicate}) AS {name}" for name in ("ids", "vectors")
    ]
    return messages.selectExpr("block", "packet", *payload_exprs)


def _alternate(
    users: DataFrame,
    artists: DataFrame,
    start: DataFrame,
    solver: BlockSolver,
    iterations: int,
) -> list[DataFrame]:
    """Run the ALS iterations and return the final user and artist factors as ``id, features``."""

    def process_messages(
        messages: DataFrame, block_df: DataFrame, handler=solver.step, **kwargs
    ) -> DataFrame:
        incoming = messages.repartitionById(solver.addresses, "block")
        is_shared = solver.lanes > 1 and "readers" in messages.columns
        lane_dfs = [block_df.where(f"lane = {lane}") for lane in range(solver.lanes)]
        outgoing = union_all(
            lane_df.drop("lane")
            .groupBy("block")
            .cogroup(
                (
                    _filter_messages_for_lane(incoming, lane_id)
                    if is_shared
                    else incoming
                ).groupBy("block")
            )
            .applyInArrow(
                lambda packed, received: handler(packed, received, **kwargs), MAIL
            )
            for lane_id, lane_df in enumerate(
                lane_dfs if solver.lanes > 1 else [block_df]
            )
        )
        # Spark reuses one shuffle for all lanes only if its upstream plan has no cached table.
        return cut_plan(outgoing) if solver.lanes > 1 else outgoing

    def save_messages(
        messages: DataFrame, store: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return (
            store_and_release(messages, store) if solver.lanes > 1 else store(messages)
        )

    initial_factors = start.selectExpr("bigint(artist_id) AS id", "features")
    messages = process_messages(
        initial_factors.withColumn("block", _hash_to_block("id", solver.addresses)),
        artists,
        solver.start,
    )
    checkpoint = IterationStateStore(start.sparkSession)
    for iteration in range(1, iterations):
        messages = process_messages(
            process_messages(messages, users, hand_in=False), artists, hand_in=False
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            messages = save_messages(messages, checkpoint.store)
    factors, is_result = [], col("block") == RESULTS
    for block_df in (users, artists):
        messages = process_messages(
            messages.where(~is_result), block_df, hand_in=True, reply=block_df is users
        )
        messages = save_messages(messages, materialize)
        factors.append(messages.where(is_result).mapInArrow(unpack_results, VECTORS))
    return factors


def fold_in_users(
    plays: DataFrame, artists: DataFrame, equations: LeastSquares
) -> DataFrame:
    """Compute ``user_id, reports, features`` for users who liked an artist that has a vector."""
    pairs = lookup(equations.weigh(plays), artists, "artist_id", "inner")
    sums = equations.partial_sums(pairs.sortWithinPartitions("user_id"), "user_id")
    users = equations.solve(sums, "user_id", equations.gram(artists))
    return users.where("liked > 0").drop("liked")
