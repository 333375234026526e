SELECT reporter_id, count(*) AS batches_total FROM progress GROUP BY reporter_id
