"""Model dependency graph, materialization settings and model selection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillmart.plans import intermediate, marts
from tillmart.plans.staging import STAGING

# Materialization strategy for each layer.
MATERIALIZATION = {"staging": "view", "intermediate": "ephemeral", "marts": "table"}


@dataclass(frozen=True)
class Model:
    """A named transformation of upstream DataFrames."""

    name: str
    build: Callable[..., DataFrame]
    layer: str
    inputs: tuple[str, ...]
    needs_clock: bool = False

    @property
    def materialized(self) -> str:
        """The materialization strategy: 'view', 'ephemeral' or 'table'."""
        return MATERIALIZATION[self.layer]


_PRICED_LINE_INPUTS = ("stg_order_items", "stg_products")

_MODELS_IN_BUILD_ORDER = (
    *(
        Model(name, model, "staging", (model.source.name,), needs_clock=True)
        for name, model in STAGING.items()
    ),
    Model(
        "int_order_aggregates",
        intermediate.int_order_aggregates,
        "intermediate",
        _PRICED_LINE_INPUTS,
    ),
    Model(
        "int_user_metrics",
        intermediate.int_user_metrics,
        "intermediate",
        ("stg_orders", "int_order_aggregates"),
    ),
    Model(
        "fct_sales",
        marts.fct_sales,
        "marts",
        ("stg_orders", *_PRICED_LINE_INPUTS, "int_order_aggregates"),
        needs_clock=True,
    ),
    Model("dim_users", marts.dim_users, "marts", ("stg_users", "int_user_metrics")),
    Model("kpi_daily_sales", marts.kpi_daily_sales, "marts", ("fct_sales",)),
    Model("kpi_category_sales", marts.kpi_category_sales, "marts", ("fct_sales",)),
)

MODELS = {model.name: model for model in _MODELS_IN_BUILD_ORDER}
MARTS = tuple(name for name, model in MODELS.items() if model.layer == "marts")


def upstream_of(name: str) -> set[str]:
    """Return all models and source tables that a model depends on, directly or transitively."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream_of, inputs))


def select_models(*selectors: str) -> list[Model]:
    """Return the models matching any selector in build order, or all models if none is given.

    A selector is a layer, a model, or ``+model`` for a model and its upstream dependencies.
    """
    selected = set() if selectors else set(MODELS)
    for selector in selectors:
        if selector in MATERIALIZATION:
            selected |= {
                name for name, model in MODELS.items() if model.layer == selector
            }
        elif selector in MODELS:
            selected.add(selector)
        elif selector.startswith("+") and selector[1:] in MODELS:
            selected |= {selector[1:], *upstream_of(selector[1:])}
        else:
            raise ValueError(
                f"Unknown selector {selector!r}: give a layer, a model or +model."
            )
    return [model for name, model in MODELS.items() if name in selected]
