SELECT panel, job, instance, labels, t, value / unit AS value
FROM $counter_rate
JOIN (
    VALUES ('net_transmit_mb', 'node_network_transmit_bytes_total', 1048576),
           ('net_receive_mb', 'node_network_receive_bytes_total', 1048576),
           ('disk_read_mb', 'node_disk_read_bytes_total', 1048576),
           ('disk_write_mb', 'node_disk_written_bytes_total', 1048576),
           ('disk_read_ops', 'node_disk_reads_completed_total', 1)
) panels (panel, metric, unit) USING (metric)
