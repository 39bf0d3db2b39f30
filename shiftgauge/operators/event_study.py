"""Event study regressions with entity and month fixed effects and exposure-by-month interactions.

The dummy design matrix has one column per entity and is never materialised for fitting. After
demeaning within entities, its cross-products reduce to three month-by-month matrices, weighted by
1, exposure and exposure squared. The first pass sums these for all specifications at once, and the
second aggregates the residuals and cluster scores.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from shiftgauge.errors import NotIdentifiedError
from shiftgauge.functions.aggregates import varies
from shiftgauge.functions.arithmetic import r_squared
from shiftgauge.functions.dates import month_label
from shiftgauge.functions.distributions import (
    f_p_value,
    is_positive_definite,
    wald_statistic,
)
from shiftgauge.operators.blocks import CELLS, Block, pack, sum_blocks
from shiftgauge.operators.normal_equations import period_scatter
from shiftgauge.operators.ordering import with_position
from shiftgauge.session import checkpoint, create_small_df

MonthFilter = Callable[[Column], Column]

_MODEL_SCHEMA = """
    name string, reference date, months array<date>, beta array<double>,
    covariance array<array<double>>, n_entities long, n_cells long,
    ssr double, ssr_restricted double
"""


class EventPanel(NamedTuple):
    """An event study sample: packed `entities` with their exposure, and a count of dropped cells."""

    entities: DataFrame
    entity: str
    months: list[date]
    n_cells: int
    n_dropped: int

    @property
    def cells(self) -> DataFrame:
        """The panel in long format, with one row per entity and `month_start`."""
        return self.entities.select("*", inline(CELLS)).drop(CELLS)

    def with_attributes(self, columns: Mapping[str, Column]) -> "EventPanel":
        """Return a copy of the panel with the given entity-level columns added or replaced."""
        return self._replace(entities=self.entities.withColumns(dict(columns)))


class Specification(NamedTuple):
    """Column names for one event study. Exposure must be constant within each entity."""

    outcome: str
    exposure: str


def event_panel(
    cells: DataFrame,
    entity: str,
    outcome: str,
    exposure: str,
    attributes: Sequence[str] = (),
) -> EventPanel:
    """Build a panel of cells with non-null outcome and exposure, in months where exposure varies.

    The cells are packed and checkpointed once. Exposure and the other `attributes` must be constant
    within each entity, and are stored once per entity.
    """
    keys = [entity, exposure, *attributes]
    packed_df = checkpoint(
        pack(cells, keys, [name for name in cells.columns if name not in keys])
    )
    observed_exposure = when(isnotnull(outcome), col(exposure))
    input_cells = packed_df.select(exposure, inline(CELLS))
    month_stats_df = input_cells.groupBy("month_start").agg(
        count("*").alias("n_offered"),
        count(observed_exposure).alias("n_complete"),
        varies(observed_exposure).alias("varies"),
    )
    month_stats = month_stats_df.collect()
    valid_counts = {
        month.month_start: month.n_complete for month in month_stats if month.varies
    }
    constant_months = [month.month_start for month in month_stats if not month.varies]
    n_cells = sum(valid_counts.values())
    n_input = sum(month.n_offered for month in month_stats)
    valid_cells = F.filter(
        CELLS,
        lambda cell: cell[outcome].isNotNull()
        & ~cell.month_start.isin(constant_months),
    )
    valid_df = packed_df.withColumn(CELLS, valid_cells).filter(
        isnotnull(exposure) & (size(CELLS) > 0)
    )
    return EventPanel(
        valid_df, entity, sorted(valid_counts), n_cells, n_input - n_cells
    )


def fit_event_studies(
    panel: EventPanel,
    specifications: Mapping[str, Specification],
    reference: date,
    weight: str | None = None,
) -> DataFrame:
    """Fit each specification, returning one model row with `beta` and entity-clustered `covariance`.

    The sandwich estimator is scaled by G/(G-1) * (N-1)/(N-K), where K includes the fixed effects.
    The optional `weight` must be positive and constant within each entity; it does not affect G, N
    or K.
    """
    n_months = len(panel.months)
    n_specs = len(specifications)
    if reference not in panel.months:
        raise NotIdentifiedError(
            f"the reference month {reference:%Y-%m} is absent from the panel"
        )
    design = _Design(
        list(specifications.values()), np.array(panel.months, "datetime64[D]"), weight
    )
    required_cols = {
        name
        for columns in (*design.specifications, [weight])
        for name in columns
        if name
    }
    packed_df = _with_cell_columns(
        panel.entities, ["month_start", *sorted(required_cols)]
    )

    shapes = {
        "scatter": (n_specs, 3, n_months, n_months),
        "right_side": (n_specs, 2 * n_months),
        "entities": (),
    }
    sums = sum_blocks(packed_df, partial(_normal_equations, design), shapes)
    n_entities = round(float(sums["entities"]))
    n_cells = panel.n_cells
    n_parameters = n_entities + 2 * (n_months - 1)
    if n_cells <= n_parameters:
        raise NotIdentifiedError("no degree of freedom is left")

    free_mask = np.array([month != reference for month in panel.months])
    solutions = [
        _solve(name, scatter, rhs, free_mask)
        for name, scatter, rhs in zip(
            specifications, sums["scatter"], sums["right_side"]
        )
    ]
    shapes = {
        "sandwich": (n_specs, n_months - 1, n_months - 1),
        "squares": (n_specs, 3),
    }
    sums = sum_blocks(packed_df, partial(_residual_sums, design, solutions), shapes)

    correction = (
        n_entities / (n_entities - 1) * (n_cells - 1) / (n_cells - n_parameters)
    )
    months = [month for month in panel.months if month != reference]
    rows = []
    for i, name in enumerate(specifications):
        beta = solutions[i].slopes[free_mask]
        covariance = correction * sums["sandwich"][i]
        # Zero out the rounding error left by an exact fit so it is not treated as residual variance.
        uncentred_ss, *raw_ssrs = sums["squares"][i]
        ssrs = [value if value > 1e-24 * uncentred_ss else 0.0 for value in raw_ssrs]
        rows.append(
            (
                name,
                reference,
                months,
                beta,
                covariance.tolist(),
                n_entities,
                n_cells,
                *ssrs,
            )
        )
    return create_small_df(panel.cells.sparkSession, rows, _MODEL_SCHEMA)


def event_coefficients(models: DataFrame) -> DataFrame:
    """Return `beta` and `se` for each model `name` and `month_start`."""
    struct_expr = (
        "struct(month AS month_start, beta[at] AS beta, sqrt(covariance[at][at]) AS se)"
    )
    return models.selectExpr(
        "name", f"inline(transform(months, (month, at) -> {struct_expr}))"
    )


def event_summary(models: DataFrame) -> DataFrame:
    """Summarise each model's sample, mean pre- and post-period coefficients and partial R-squared."""
    reference = col("reference")
    all_months = array_append("months", reference)
    return models.select(
        "name",
        "n_entities",
        "n_cells",
        month_label(array_min(all_months)).alias("first_month"),
        month_label(array_max(all_months)).alias("last_month"),
        _mean_beta(lambda month: month < reference).alias("pre_avg_beta"),
        _mean_beta(lambda month: month > reference).alias("post_avg_beta"),
        r_squared(col("ssr_restricted"), col("ssr")).alias("partial_r2"),
    )


def joint_tests(
    models: DataFrame, spans: Mapping[str, MonthFilter], min_extra_clusters: int = 5
) -> DataFrame:
    """Run a Wald test that the coefficients are jointly zero for each named span of months.

    The result is null unless entities outnumber the tested terms by at least `min_extra_clusters`.
    With fewer clusters, the clustered covariance is too poorly estimated to invert.
    """
    hypotheses = [
        struct(lit(name).alias("span"), _positions(month_filter).alias("tested"))
        for name, month_filter in spans.items()
    ]
    tests = models.select("*", inline(array(*hypotheses))).selectExpr(
        "name",
        "span",
        "size(tested) AS n_terms",
        "n_entities",
        "transform(tested, a -> beta[a]) AS beta",
        "transform(tested, a -> transform(tested, b -> covariance[a][b])) AS covariance",
    )
    n_terms = col("n_terms")
    n_entities = col("n_entities")
    wald = when(
        n_entities >= n_terms + min_extra_clusters, wald_statistic("beta", "covariance")
    )
    return (
        tests.withColumn("wald", wald)
        .withColumn("f_stat", try_divide("wald", n_terms))
        .withColumn("p_value", f_p_value("f_stat", n_terms, n_entities - 1))
        .drop("beta", "covariance")
    )


def build_sparse_design_matrix(
    panel: EventPanel, exposure: str, reference: date, entity_label: str
) -> DataFrame:
    """Build the dummy design matrix in long format, with `column_index`, `term` and `value`.

    There is one row per cell and entry. Matrix columns are ordered as intercept, entity dummies,
    month dummies (both dropping the first level), then exposure interactions for every month
    except the reference.
    """
    entities = with_position(
        panel.cells.select(panel.entity).distinct(), [panel.entity], "rank"
    )
    entities = checkpoint(entities)
    n_entities = entities.count()
    month_index = col("month")
    rank = col("rank")
    month_start = col("month_start")
    is_after_reference = ((month_start > reference) & (reference in panel.months)).cast(
        "int"
    )
    interaction_index = (
        n_entities + len(panel.months) - 1 + month_index - is_after_reference
    )

    def make_entry(index: Column, prefix: str, level: Column, value: Column) -> Column:
        term = concat(lit(prefix), level).alias("term")
        return struct(
            index.cast("long").alias("column_index"), term, value.alias("value")
        )

    one, label = lit(1.0), month_label(month_start)
    entries = array(
        make_entry(lit(0), "const", lit(""), one),
        when(
            rank > 1, make_entry(rank - 1, f"{entity_label}:", col(panel.entity), one)
        ),
        when(
            month_index > 0,
            make_entry(n_entities - 1 + month_index, "month:", label, one),
        ),
        when(
            month_start != reference,
            make_entry(interaction_index, "exposure:", label, col(exposure)),
        ),
    )
    calendar = create_small_df(
        entities.sparkSession, enumerate(panel.months), "month long, month_start date"
    )
    cells = panel.cells.join(broadcast(calendar), "month_start").join(
        entities, panel.entity
    )
    exploded_df = cells.select(panel.entity, "month_start", inline(entries))
    return exploded_df.dropna(subset="column_index")


def _with_cell_columns(entities: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project the packed cells to the named columns, copying entity-level columns into each cell."""
    entity_cols = entities.columns

    def project_cell(cell: Column) -> Column:
        return struct(
            *[
                (col(name) if name in entity_cols else cell[name]).alias(name)
                for name in names
            ]
        )

    return entities.select(transform(CELLS, project_cell).alias(CELLS))


def _positions(month_filter: MonthFilter) -> Column:
    """Return the indices in a model's arrays of the months that match `month_filter`."""
    return array_compact(
        transform("months", lambda month, i: when(month_filter(month), i))
    )


def _mean_beta(month_filter: MonthFilter) -> Column:
    positions = _positions(month_filter)
    total = aggregate(positions, lit(0.0), lambda acc, i: acc + get("beta", i))
    return try_divide(total, size(positions))


class _Design(NamedTuple):
    specifications: list[Specification]
    months: np.ndarray
    weight: str | None


class _Solution(NamedTuple):
    """Estimates for one specification.

    `levels` and `slopes` are the month effects and exposure coefficients. `restricted` holds the
    month effects fitted without exposure, and `bread` the slope rows of the inverse Gram matrix.
    """

    levels: np.ndarray
    slopes: np.ndarray
    restricted: np.ndarray
    bread: np.ndarray


class _DenseBlock:
    """A block represented as dense entity-by-month matrices, with missing months zero-filled."""

    def __init__(self, design: _Design, block: Block) -> None:
        self._block = block
        self._width = len(design.months)
        self._positions = np.searchsorted(design.months, block["month_start"])
        self.present = block.matrix(
            self._positions, np.ones(len(block.owner)), self._width
        )
        self._sizes = self.present.sum(axis=1)
        self.weight = (
            self.attribute(design.weight) if design.weight else np.ones(block.size)
        )

    def values(self, column: str) -> np.ndarray:
        return self._block.matrix(self._positions, self._block[column], self._width)

    def attribute(self, column: str) -> np.ndarray:
        return self._block.totals(self._block[column]) / self._sizes

    def centred(self, values: np.ndarray) -> np.ndarray:
        means = (values * self.present).sum(axis=1) / self._sizes
        return (values - means[:, None]) * self.present


def _normal_equations(design: _Design, block: Block) -> dict:
    """Compute a block's cross-products and right-hand side for each specification (first pass)."""
    dense = _DenseBlock(design, block)
    scatter, rhs = [], []
    for outcome, exposure in design.specifications:
        scales = [
            dense.weight * dense.attribute(exposure) ** power for power in range(3)
        ]
        scatter.append([period_scatter(dense.present, scale) for scale in scales])
        rhs.append(np.array(scales[:2]) @ dense.centred(dense.values(outcome)))
    return {
        "scatter": np.array(scatter),
        "right_side": np.array(rhs),
        "entities": block.size,
    }


def _solve(
    name: str, scatter: np.ndarray, rhs: np.ndarray, free_mask: np.ndarray
) -> _Solution:
    """Solve for the effects and slopes of the months in `free_mask`, fixing the reference at 0."""
    constant, linear, quadratic = (
        gram[np.ix_(free_mask, free_mask)] for gram in scatter
    )
    gram = np.block([[constant, linear], [linear, quadratic]])
    if not is_positive_definite(gram):
        raise NotIdentifiedError(f"the design of {name} is collinear")
    param_mask = np.tile(free_mask, 2)
    inverse = np.zeros((len(param_mask), len(param_mask)))
    inverse[np.ix_(param_mask, param_mask)] = np.linalg.inv(gram)
    restricted = np.zeros(len(free_mask))
    restricted[free_mask] = np.linalg.solve(constant, rhs[: len(free_mask)][free_mask])
    return _Solution(
        *np.split(inverse @ rhs, 2), restricted, inverse[len(free_mask) :][free_mask]
    )


def _residual_sums(design: _Design, solutions: list[_Solution], block: Block) -> dict:
    """Compute a block's contribution to the sandwich covariance and sums of squares (second pass).

    The sums of squares are of the raw outcome, full-model residuals and restricted-model residuals.
    """
    dense = _DenseBlock(design, block)
    sandwich, sums_of_squares = [], []
    for (outcome, exposure), solution in zip(design.specifications, solutions):
        y = dense.values(outcome)
        z = dense.attribute(exposure)[:, None]
        residual = dense.centred(y - solution.levels - z * solution.slopes)
        influence = (
            np.hstack([residual, z * residual])
            * dense.weight[:, None]
            @ solution.bread.T
        )
        sandwich.append(influence.T @ influence)
        terms = (y, residual, dense.centred(y - solution.restricted))
        sums_of_squares.append([dense.weight @ (term**2).sum(axis=1) for term in terms])
    return {"sandwich": np.array(sandwich), "squares": np.array(sums_of_squares)}
