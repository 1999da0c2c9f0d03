WITH snapshots AS $snapshots_with_feed
SELECT dataset, report, position, label, children, dataset IN (SELECT dataset FROM snapshot_feed) AS refreshed
FROM $report_documents_publish
