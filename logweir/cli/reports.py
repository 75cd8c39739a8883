"""Registry of the reports and models whose only input is stored log rows, keyed by name."""

from logweir.analysis import access, attacks, delivery, reliability, volume
from logweir.learning import hosts, incidents, templates

REPORTS = {
    report.__name__: report
    for report in (
        access.jump_host_rank,
        access.lateral_reach,
        access.login_components,
        access.sudo_audit,
        attacks.ban_intervals,
        attacks.failed_logins_by_source,
        attacks.failures_while_banned,
        attacks.logins_after_failures,
        attacks.port_scans,
        delivery.late_rows_by_shard,
        hosts.cluster_hosts,
        hosts.predict_host_role,
        incidents.group_incidents,
        reliability.crash_loops,
        reliability.memory_kills,
        templates.mine_templates,
        volume.frequent_messages,
        volume.message_templates,
        volume.noisiest_hosts,
        volume.volume_rollup,
        volume.volume_spikes,
    )
}
