"""Expected job results, defined by independent reference queries in DuckDB SQL.

Each `<result>.sql` file is stored next to the job that computes that result and uses the shared
CTEs in `terms.sql`. The queries expect each input table to be registered as a same-named view.
"""

from importlib import resources

_PLANS = resources.files(__package__)

# Jobs whose final output must match another job's, regardless of how the input is batched.
EQUIVALENT_JOBS = {
    "customer_table_stream": "customer_table",
    "display_orders_stream": "display_orders",
    "login_counts_custom_state": "login_counts",
    "login_counts_stream": "login_counts",
    "login_totals_stream": "login_totals",
}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query` to form a complete SQL statement."""
    shared_ctes = (_PLANS / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def load_expected_sql() -> dict[str, str]:
    """Return the reference SQL for every job with a fixed expected result, keyed by job name."""
    statements = {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for folder in (_PLANS, *(entry for entry in _PLANS.iterdir() if entry.is_dir()))
        for file in folder.iterdir()
        if file.name.endswith(".sql") and file.name != "terms.sql"
    }
    statements |= {
        job: statements[reference_job] for job, reference_job in EQUIVALENT_JOBS.items()
    }
    return dict(sorted(statements.items()))
