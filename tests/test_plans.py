"""Plan shape: no Cartesian products, no row-at-a-time Python, Python only where needed."""

import inspect

import pytest

from tessera.plans import audit, billing, census, logs, rates

# Modules and jobs that parse documents or fit models in Python.
PYTHON_ALLOWED = {"rates", "billing_forecast", "forecast_backtest"}
SKIP = {"fragments", "panel", "forecast_input", "busiest_code_and_tin", "model_path", "fit_risk_model",
        "price_transparency", "census_risk_tiers", "risk_elbow_curve", "wellbeing_regression_sweep",
        "risk_tier_counts", "zip_risk_history", "risk_model_batch_scoring", "billing_forecast", "usage_dedup",
        "census_panel", "risk_features_scaled", "provider_groups", "procedure_codes", "negotiated_rates",
        "rate_prices", "rate_providers"}


def _jobs():
    for mod in (audit, billing, census, logs, rates):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in SKIP:
                continue
            # Jobs that also need a folder of arriving files are run by tests of their own.
            params = inspect.signature(fn).parameters.values()
            if [p.name for p in params if p.default is p.empty] == ["spark", "folder"]:
                yield mod.__name__.rsplit(".", 1)[-1], name, fn


JOBS = list(_jobs())


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[j[1] for j in JOBS])
def test_plan_shape(spark, small, module, name, fn):
    plan = fn(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if not {module, name} & PYTHON_ALLOWED:
        assert "MapInArrow" not in plan and "FlatMapGroupsInPandas" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small):
    plan = audit.audit_permission_changes(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(service_name), IsNotNull(audit_level), EqualTo(service_name,unityCatalog)" in plan
    plan = billing.job_costs(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "ingestion_date" not in plan.split("ReadSchema")[1].split("\n")[0]
