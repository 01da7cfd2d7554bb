"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidelog.plans.customers.history import (
    customer_change_feed,
    customer_history,
    customer_month_end_tables,
)
from tidelog.plans.customers.links import linked_customer_ids
from tidelog.plans.customers.publish import (
    customer_log_compaction,
    publish_customer_snapshot,
)
from tidelog.plans.customers.table import (
    customer_table,
    customer_table_merge,
    customer_table_stream,
)
from tidelog.plans.deployments import (
    broker_publish,
    display_orders_live,
    start_all_jobs,
    take_over_deployment,
)
from tidelog.plans.logins.activity import (
    approx_active_users,
    hourly_logins_stream,
    login_sessions,
)
from tidelog.plans.logins.anomalies import login_anomalies
from tidelog.plans.logins.counts import (
    count_log_audit,
    login_counts,
    login_counts_coalesced,
)
from tidelog.plans.logins.habits import login_habit_clusters
from tidelog.plans.logins.stateful import (
    login_counts_custom_state,
    login_gaps_stream,
    login_state_upgrade,
)
from tidelog.plans.logins.streams import (
    login_counts_carried_over,
    login_counts_coalesced_stream,
    login_counts_restart,
    login_counts_stream,
    login_flow_metrics_stream,
)
from tidelog.plans.logins.totals import (
    login_totals,
    login_totals_merge,
    login_totals_stream,
)
from tidelog.plans.logs.archive import log_archive_json
from tidelog.plans.logs.backlog import job_backlog, log_scan_from_positions
from tidelog.plans.logs.decoding import (
    decode_customers,
    decode_login_counts,
    decode_logins,
    decode_orders,
    decode_strict,
    malformed_quarantine,
)
from tidelog.plans.logs.ingest import broker_ingest
from tidelog.plans.logs.payloads import key_payload_mismatches, payload_field_profile
from tidelog.plans.logs.routing import broker_route_stream
from tidelog.plans.logs.shards import (
    approx_hot_keys,
    approx_lateness_quantiles,
    shard_profile,
    split_keys,
)
from tidelog.plans.orders.audits import (
    race_prone_orders,
    stale_display_orders,
    unmatched_orders,
)
from tidelog.plans.orders.current import (
    current_orders,
    display_order_table,
    open_orders_stream,
)
from tidelog.plans.orders.display import (
    display_orders,
    order_flow_metrics,
    orders_rekeyed_by_customer,
)
from tidelog.plans.orders.held import held_orders_stream
from tidelog.plans.orders.lifecycle import order_lifecycle_fold, order_lifecycle_stream
from tidelog.plans.orders.raise_model import order_raise_model
from tidelog.plans.orders.recovery import (
    backfill_display_orders,
    display_orders_state_loss,
    display_orders_state_rebuild,
    late_customer_recovery,
)
from tidelog.plans.orders.resends import drop_resent_orders_stream
from tidelog.plans.orders.streams import (
    customer_order_counts_stream,
    display_orders_restart,
    display_orders_stream,
)
from tidelog.plans.orders.variants import (
    display_orders_arrival_order,
    display_orders_from_snapshot,
    display_orders_incremental,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        start_all_jobs,
        take_over_deployment,
        broker_publish,
        customer_change_feed,
        customer_history,
        customer_month_end_tables,
        linked_customer_ids,
        customer_log_compaction,
        publish_customer_snapshot,
        customer_table,
        customer_table_stream,
        customer_table_merge,
        hourly_logins_stream,
        login_sessions,
        approx_active_users,
        login_anomalies,
        login_counts,
        login_counts_coalesced,
        count_log_audit,
        login_habit_clusters,
        login_counts_custom_state,
        login_gaps_stream,
        login_state_upgrade,
        login_counts_stream,
        login_counts_coalesced_stream,
        login_counts_restart,
        login_counts_carried_over,
        login_flow_metrics_stream,
        login_totals,
        login_totals_stream,
        login_totals_merge,
        log_archive_json,
        log_scan_from_positions,
        job_backlog,
        decode_customers,
        decode_orders,
        decode_logins,
        decode_login_counts,
        malformed_quarantine,
        decode_strict,
        broker_ingest,
        key_payload_mismatches,
        payload_field_profile,
        broker_route_stream,
        shard_profile,
        split_keys,
        approx_lateness_quantiles,
        approx_hot_keys,
        unmatched_orders,
        stale_display_orders,
        race_prone_orders,
        current_orders,
        display_order_table,
        open_orders_stream,
        display_orders,
        order_flow_metrics,
        orders_rekeyed_by_customer,
        held_orders_stream,
        order_lifecycle_fold,
        order_lifecycle_stream,
        order_raise_model,
        display_orders_state_loss,
        display_orders_state_rebuild,
        backfill_display_orders,
        late_customer_recovery,
        drop_resent_orders_stream,
        display_orders_stream,
        display_orders_restart,
        display_orders_live,
        customer_order_counts_stream,
        display_orders_from_snapshot,
        display_orders_arrival_order,
        display_orders_incremental,
    )
}
