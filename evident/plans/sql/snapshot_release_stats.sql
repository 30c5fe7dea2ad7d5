, k AS (SELECT DISTINCT build, hgvs_id, release_date, ingested_at FROM annotation_records),
  f AS (SELECT build, hgvs_id, min(release_date) AS first_release FROM k GROUP BY build, hgvs_id)
SELECT k.build, k.release_date, count(DISTINCT k.hgvs_id) AS n_records,
       count(DISTINCT k.hgvs_id) FILTER (WHERE k.release_date = f.first_release) AS n_new,
       count(DISTINCT k.hgvs_id) FILTER (WHERE k.release_date > f.first_release) AS n_updates,
       count(DISTINCT k.hgvs_id) FILTER (WHERE k.ingested_at > CAST(k.release_date AS TIMESTAMPTZ) + INTERVAL 30 DAY) AS n_late
FROM k JOIN f USING (build, hgvs_id) GROUP BY k.build, k.release_date
