-- stream_complete_batches: what the ledger of released batches holds after both feeds, in DuckDB SQL.
SELECT batch_id, n_declared, coalesce(n_received, 0) AS n_received,
       CASE WHEN n_declared IS NULL THEN 'undeclared'
            WHEN coalesce(n_received, 0) < n_declared THEN 'incomplete'
            ELSE 'complete' END AS status
FROM (SELECT batch_id, max(n_tuples) AS n_declared FROM batch_manifests GROUP BY batch_id)
FULL JOIN (SELECT batch_id, count(DISTINCT seq) AS n_received FROM insert_batches GROUP BY batch_id) USING (batch_id)
