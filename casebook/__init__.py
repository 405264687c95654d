"""casebook: set-at-a-time analytics and batch workflows for a case registry on Spark.

The registry holds accounts and roles, visitors' applications, requests (visits and
sanctions), agent and visitor records, watch assignments, daily behaviour reports and
warnings.  Every view, rule, workflow and generator here is a DataFrame transform over a
snapshot of those tables, so the same code runs on a laptop and on a cluster.
"""

from casebook.session import build_session, checkpoint_dir, output_dir
from casebook.sources.registry import Registry, load_registry, read_table

__all__ = [
    "Registry",
    "build_session",
    "checkpoint_dir",
    "load_registry",
    "output_dir",
    "read_table",
]
