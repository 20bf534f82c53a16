-- Cells arriving over 90 days after the first cell of their line, per series and year.
WITH f AS (SELECT dataset, source_row, min(loaded_at) AS first_at FROM watershed_rates GROUP BY dataset, source_row),
d AS (SELECT r.dataset, r.year, epoch(r.loaded_at) - epoch(f.first_at) AS delay
      FROM watershed_rates r JOIN f ON f.dataset = r.dataset AND f.source_row = r.source_row)
SELECT dataset, year, count(*) AS n_cells, count(*) FILTER (WHERE delay > 90 * 86400) AS n_late,
       CAST(coalesce(max(floor(delay / 86400)) FILTER (WHERE delay > 90 * 86400), 0) AS BIGINT) AS max_delay_days
FROM d GROUP BY dataset, year
