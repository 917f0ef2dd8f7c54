"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is a self-contained query over the input tables registered as
views under their own names. Tests run them and compare with the Spark plans.
"""

from __future__ import annotations

# Enrichment shared by the statements below: exact stop-id join, per-axis fallback.
_ENRICHED = """
  SELECT v.*, s.stop_lat, s.stop_lon,
         CASE WHEN v.latitude = 0.0 THEN s.stop_lat ELSE v.latitude END AS final_lat,
         CASE WHEN v.longitude = 0.0 THEN s.stop_lon ELSE v.longitude END AS final_lon
  FROM vehicle_positions v LEFT JOIN stops s ON v.current_stop_id = s.stop_id
"""

LOCATED_POSITIONS_SQL = f"""
WITH e AS ({_ENRICHED})
SELECT seq, batch_ts, train_id, route_id, current_status, current_stop_id,
       to_timestamp(event_epoch) AS event_timestamp, final_lat, final_lon
FROM e WHERE final_lat IS NOT NULL AND final_lon IS NOT NULL
"""

STAGING_VALIDATION_SQL = """
SELECT seq, reason, train_id, route_id FROM (
  SELECT seq, train_id, route_id,
         CASE WHEN train_id IS NULL THEN 'null_train'
              WHEN event_epoch IS NULL THEN 'null_time'
              WHEN length(train_id) > 100 THEN 'train_too_long'
              WHEN length(route_id) > 10 THEN 'route_too_long'
              WHEN length(current_status) > 50 THEN 'status_too_long'
              WHEN length(current_stop_id) > 50 THEN 'stop_too_long' END AS reason
  FROM vehicle_positions) WHERE reason IS NOT NULL
"""

# Kept rows and their proximity counts by brute force (no zones: multiplier is
# checked separately against an exact point-in-polygon model).
PROXIMITY_COUNTS_SQL = f"""
WITH e AS ({_ENRICHED}),
k AS (
  SELECT seq, batch_ts, train_id, final_lon AS lon, final_lat AS lat, to_timestamp(event_epoch) AS ev
  FROM e
  WHERE final_lat IS NOT NULL AND final_lon IS NOT NULL AND event_epoch IS NOT NULL
    AND train_id IS NOT NULL AND length(train_id) <= 100 AND coalesce(length(route_id), 0) <= 10
    AND coalesce(length(current_status), 0) <= 50 AND coalesce(length(current_stop_id), 0) <= 50)
SELECT r.seq, r.lon, r.lat,
       (SELECT count(*) FROM k p
        WHERE (p.batch_ts < r.batch_ts OR (p.batch_ts = r.batch_ts AND p.seq < r.seq))
          AND p.train_id <> r.train_id
          AND p.ev > r.batch_ts - INTERVAL 120 SECOND
          AND sqrt((r.lon - p.lon) * (r.lon - p.lon) + (r.lat - p.lat) * (r.lat - p.lat)) <= 0.0027
       ) AS proximity_count
FROM k r
"""

ROUTE_HOURLY_ACTIVITY_SQL = f"""
WITH e AS ({_ENRICHED}),
loc AS (SELECT seq, bool_or(final_lat IS NOT NULL AND final_lon IS NOT NULL) AS located FROM e GROUP BY seq)
SELECT v.route_id, date_trunc('hour', v.batch_ts) AS hour_start, count(*) AS rows,
       count(DISTINCT v.train_id) AS trains, sum(CASE WHEN l.located THEN 1 ELSE 0 END) AS located,
       sum(CASE WHEN v.current_status = 'STOPPED_AT' THEN 1 ELSE 0 END) AS stopped
FROM vehicle_positions v JOIN loc l USING (seq)
GROUP BY 1, 2
"""

_LAG = "(epoch_us(batch_ts) - event_epoch * 1000000) / 1e6"

LATE_EVENT_REPORT_SQL = f"""
SELECT route_id,
       CASE WHEN {_LAG} < 0 THEN 'ahead' WHEN {_LAG} <= 120 THEN 'on_time'
            WHEN {_LAG} <= 600 THEN 'late' ELSE 'expired' END AS lateness,
       count(*) AS rows, count(DISTINCT train_id) AS trains, max({_LAG}) AS max_lag_s
FROM vehicle_positions WHERE event_epoch IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_UPDATE_REPORT_SQL = """
WITH o AS (
  SELECT *, lag(route_id) OVER w AS p_route, lag(latitude) OVER w AS p_lat, lag(longitude) OVER w AS p_lon,
         lag(current_status) OVER w AS p_status, lag(current_stop_id) OVER w AS p_stop,
         lag(event_epoch) OVER w AS p_ev, row_number() OVER w AS rn
  FROM vehicle_positions WHERE train_id IS NOT NULL
  WINDOW w AS (PARTITION BY train_id ORDER BY batch_ts, seq)),
f AS (
  SELECT train_id, batch_ts, seq,
         rn > 1 AND route_id IS NOT DISTINCT FROM p_route AND latitude IS NOT DISTINCT FROM p_lat
         AND longitude IS NOT DISTINCT FROM p_lon AND current_status IS NOT DISTINCT FROM p_status
         AND current_stop_id IS NOT DISTINCT FROM p_stop AND event_epoch IS NOT DISTINCT FROM p_ev AS resend
  FROM o),
g AS (
  SELECT *, sum(CASE WHEN resend THEN 0 ELSE 1 END) OVER (PARTITION BY train_id ORDER BY batch_ts, seq) AS grp
  FROM f)
SELECT train_id, sum(n) AS updates, sum(r) AS resends, max(n) AS longest_run
FROM (SELECT train_id, grp, count(*) AS n, sum(CASE WHEN resend THEN 1 ELSE 0 END) AS r FROM g GROUP BY 1, 2)
GROUP BY 1
"""

TRAIN_ROUTE_CONFLICTS_SQL = """
SELECT train_id, list_sort(list(DISTINCT route_id)) AS routes, count(*) AS rows
FROM vehicle_positions WHERE train_id IS NOT NULL AND route_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT route_id) >= 2
"""

TRAIN_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT train_id, event_epoch FROM vehicle_positions
           WHERE train_id IS NOT NULL AND event_epoch IS NOT NULL)
SELECT train_id, to_timestamp(min(event_epoch)) AS first_event, to_timestamp(max(event_epoch)) AS last_event,
       count(*) AS distinct_events, max(gap) AS max_gap_s
FROM (SELECT *, event_epoch - lag(event_epoch) OVER (PARTITION BY train_id ORDER BY event_epoch) AS gap FROM d)
GROUP BY 1
"""

BUSIEST_STOPS_SQL = """
WITH c AS (
  SELECT current_stop_id, count(DISTINCT train_id) AS trains, count(*) AS rows
  FROM vehicle_positions
  WHERE current_status = 'STOPPED_AT' AND train_id IS NOT NULL
    AND current_stop_id IN (SELECT stop_id FROM stops)
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trains DESC, rows DESC, current_stop_id) AS INTEGER) AS rank,
       current_stop_id, trains, rows
FROM c ORDER BY rank LIMIT 20
"""

FALLBACK_REPORT_SQL = f"""
WITH e AS ({_ENRICHED})
SELECT route_id,
       CASE WHEN final_lat IS NULL OR final_lon IS NULL THEN 'lost'
            WHEN latitude = 0.0 AND longitude = 0.0 THEN 'filled_both'
            WHEN latitude = 0.0 OR longitude = 0.0 THEN 'filled_one' ELSE 'reported' END AS source,
       count(*) AS rows, count(DISTINCT train_id) AS trains
FROM e GROUP BY 1, 2
"""

MICRO_BATCH_STATS_SQL = f"""
WITH e AS ({_ENRICHED}),
loc AS (SELECT seq, bool_or(final_lat IS NOT NULL AND final_lon IS NOT NULL) AS located FROM e GROUP BY seq),
v AS (SELECT v.*, l.located, epoch_us(v.batch_ts) - v.event_epoch * 1000000 AS lag_us
      FROM vehicle_positions v JOIN loc l USING (seq))
SELECT batch_ts, count(*) AS rows,
       sum(CASE WHEN located THEN 1 ELSE 0 END) AS located,
       sum(CASE WHEN train_id IS NULL OR event_epoch IS NULL OR length(train_id) > 100
                 OR length(route_id) > 10 OR length(current_status) > 50 OR length(current_stop_id) > 50
                THEN 1 ELSE 0 END) AS rejected,
       sum(CASE WHEN lag_us > 120000000 THEN 1 ELSE 0 END) AS late,
       sum(CASE WHEN lag_us > 600000000 THEN 1 ELSE 0 END) AS very_late,
       sum(CASE WHEN lag_us < 0 THEN 1 ELSE 0 END) AS ahead
FROM v GROUP BY 1
"""

# Dwells: runs of STOPPED_AT rows at one non-empty stop, per train in event order.
_DWELLS = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY event_epoch, batch_ts, seq) AS pos,
         current_status = 'STOPPED_AT' AND current_stop_id IS NOT NULL AND current_stop_id <> '' AS member
  FROM vehicle_positions WHERE train_id IS NOT NULL AND event_epoch IS NOT NULL),
s AS (
  SELECT *, CASE WHEN member AND NOT coalesce(
             lag(member) OVER w AND lag(current_stop_id) OVER w = current_stop_id, false)
             THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY train_id ORDER BY pos)),
n AS (SELECT *, sum(start) OVER (PARTITION BY train_id ORDER BY pos) AS run_index FROM s),
dwells AS (
  SELECT train_id, run_index, min(current_stop_id) AS current_stop_id,
         min(event_epoch) AS arrive_epoch, max(event_epoch) AS depart_epoch, count(*) AS reports
  FROM n WHERE member GROUP BY 1, 2)
"""

STOP_DWELL_TIMES_SQL = _DWELLS + """
SELECT train_id, CAST(run_index AS INTEGER) AS run_index, current_stop_id,
       to_timestamp(arrive_epoch) AS arrive, to_timestamp(depart_epoch) AS depart, reports,
       depart_epoch - arrive_epoch AS dwell_s
FROM dwells
"""

SEGMENT_TRAVEL_TIMES_SQL = _DWELLS + """
, legs AS (
  SELECT lag(current_stop_id) OVER w AS from_stop_id, current_stop_id AS to_stop_id,
         arrive_epoch - lag(depart_epoch) OVER w AS travel_s
  FROM dwells WINDOW w AS (PARTITION BY train_id ORDER BY run_index))
SELECT from_stop_id, to_stop_id, count(*) AS traversals, min(travel_s) AS min_s,
       CAST(quantile_disc(travel_s, 0.5) AS BIGINT) AS median_s, max(travel_s) AS max_s
FROM legs WHERE from_stop_id IS NOT NULL AND from_stop_id <> to_stop_id
GROUP BY 1, 2
"""

STOP_HEADWAYS_SQL = _DWELLS + """
, h AS (
  SELECT current_stop_id, arrive_epoch,
         arrive_epoch - lag(arrive_epoch) OVER (PARTITION BY current_stop_id ORDER BY arrive_epoch) AS gap
  FROM dwells)
SELECT current_stop_id, count(*) AS arrivals, avg(gap) AS mean_headway_s, max(gap) AS max_headway_s
FROM h GROUP BY 1
"""

TRAIN_SESSIONS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN lag(event_epoch) OVER w IS NULL OR event_epoch - lag(event_epoch) OVER w > 300
                 THEN 1 ELSE 0 END AS start
  FROM vehicle_positions WHERE train_id IS NOT NULL AND event_epoch IS NOT NULL
  WINDOW w AS (PARTITION BY train_id ORDER BY event_epoch, batch_ts, seq)),
n AS (SELECT *, sum(start) OVER (PARTITION BY train_id ORDER BY event_epoch, batch_ts, seq) AS session FROM r)
SELECT train_id, to_timestamp(min(event_epoch)) AS session_start, to_timestamp(max(event_epoch)) AS session_end,
       count(*) AS rows, count(DISTINCT current_stop_id) AS distinct_stops
FROM n GROUP BY train_id, session
"""

STATIC_FEED_VALIDATION_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'stops' AS table_name, stop_id AS item, 'duplicate_id' AS check_name
  FROM stops GROUP BY stop_id HAVING count(*) > 1
  UNION ALL
  SELECT 'stops', stop_id, 'missing_parent' FROM stops
  WHERE parent_station IS NOT NULL AND parent_station NOT IN (SELECT stop_id FROM stops)
  UNION ALL
  SELECT 'stops', stop_id, 'bad_coordinates' FROM stops
  WHERE stop_lat IS NULL OR stop_lon IS NULL OR stop_lat = 0.0 OR stop_lon = 0.0
  UNION ALL
  SELECT 'trips', trip_id, 'unknown_route' FROM trips WHERE route_id NOT IN (SELECT route_id FROM routes)
  UNION ALL
  SELECT 'transfers', from_stop_id || '>' || to_stop_id, 'unknown_stop' FROM transfers
  WHERE from_stop_id NOT IN (SELECT stop_id FROM stops) OR to_stop_id NOT IN (SELECT stop_id FROM stops)
  UNION ALL
  SELECT 'transfers', from_stop_id || '>' || to_stop_id, 'repeated_row' FROM transfers
  GROUP BY from_stop_id, to_stop_id, transfer_type, min_transfer_time HAVING count(*) > 1)
"""

STOP_LOCATION_AUDIT_SQL = """
WITH s AS (
  SELECT stop_id, min(stop_lat) AS stop_lat, min(stop_lon) AS stop_lon FROM stops GROUP BY 1
  HAVING count(*) = 1 AND min(stop_lat) IS NOT NULL AND min(stop_lon) IS NOT NULL
     AND min(stop_lat) <> 0.0 AND min(stop_lon) <> 0.0),
r AS (
  SELECT s.stop_id, sqrt((v.longitude - s.stop_lon) * (v.longitude - s.stop_lon)
                       + (v.latitude - s.stop_lat) * (v.latitude - s.stop_lat)) AS o
  FROM vehicle_positions v JOIN s ON v.current_stop_id = s.stop_id
  WHERE v.current_status = 'STOPPED_AT' AND v.latitude IS NOT NULL AND v.longitude IS NOT NULL
    AND v.latitude <> 0.0 AND v.longitude <> 0.0)
SELECT stop_id, count(*) AS reports, quantile_disc(o, 0.5) AS median_offset, max(o) AS max_offset
FROM r GROUP BY 1
"""

# Zones parsed from WKT; edges as [x1, y1, x2, y2] lists over all rings.
_ZONES = r"""
  SELECT zone_id, zone_name, multiplier, valid, rings, edges FROM (
    SELECT *, valid AND len(list_filter(rings, lambda r: len(r) < 4 OR r[1][1] <> r[len(r)][1] OR r[1][2] <> r[len(r)][2])) = 0
              AS closed
    FROM (
      SELECT zone_id, zone_name, multiplier, coalesce(regexp_full_match(trim(geom),
               '(?:SRID=4326;)?\s*(?i:POLYGON)\s*\(\s*\(\s*[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*(?:,\s*[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*)*\)\s*(?:,\s*\(\s*[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*(?:,\s*[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*)*\)\s*)*\)'),
               false) AS valid,
             list_transform(regexp_extract_all(trim(geom), '\(([^()]*)\)', 1),
               lambda r: list_transform(string_split_regex(trim(r), '\s*,\s*'),
                 lambda p: [CAST(string_split_regex(trim(p), '\s+')[1] AS DOUBLE),
                       CAST(string_split_regex(trim(p), '\s+')[2] AS DOUBLE)])) AS rings
      FROM zones) z) v,
  LATERAL (SELECT flatten(list_transform(rings, lambda r: list_transform(range(1, len(r)),
             lambda i: [r[i][1], r[i][2], r[i + 1][1], r[i + 1][2]]))) AS edges)
  WHERE closed
"""

# Strict containment of (lon, lat) in a zone row z with edge list z.edges.
_CONTAINS = """(
  len(list_filter(z.edges, lambda e: (e[2] > k.lat) <> (e[4] > k.lat)
        AND k.lon < e[1] + (k.lat - e[2]) * (e[3] - e[1]) / CASE WHEN e[4] = e[2] THEN 1 ELSE e[4] - e[2] END)) % 2 = 1
  AND len(list_filter(z.edges, lambda e: (k.lon - e[1]) * (e[4] - e[2]) - (k.lat - e[2]) * (e[3] - e[1]) = 0
        AND k.lon BETWEEN least(e[1], e[3]) AND greatest(e[1], e[3])
        AND k.lat BETWEEN least(e[2], e[4]) AND greatest(e[2], e[4]))) = 0)"""

_KEPT = f"""
  SELECT seq, batch_ts, train_id, route_id, final_lon AS lon, final_lat AS lat, current_status, current_stop_id,
         to_timestamp(event_epoch) AS event_timestamp
  FROM ({_ENRICHED}) e
  WHERE final_lat IS NOT NULL AND final_lon IS NOT NULL AND event_epoch IS NOT NULL
    AND train_id IS NOT NULL AND length(train_id) <= 100 AND coalesce(length(route_id), 0) <= 10
    AND coalesce(length(current_status), 0) <= 50 AND coalesce(length(current_stop_id), 0) <= 50
"""

# The whole scoring rule stated directly: one row per kept row.
POSITION_SCORING_SQL = f"""
WITH k AS ({_KEPT}),
zs AS ({_ZONES}),
m AS (SELECT k.seq, k.lon, k.lat, max(z.multiplier) AS mult FROM (SELECT DISTINCT seq, lon, lat FROM k) k
      JOIN zs z ON {_CONTAINS} GROUP BY 1, 2, 3),
c AS (
  SELECT r.seq, r.lon, r.lat, count(p.seq) AS proximity_count
  FROM (SELECT DISTINCT seq, batch_ts, train_id, lon, lat FROM k) r
  LEFT JOIN k p
    ON (p.batch_ts < r.batch_ts OR (p.batch_ts = r.batch_ts AND p.seq < r.seq))
   AND p.train_id <> r.train_id
   AND p.event_timestamp > r.batch_ts - INTERVAL 120 SECOND
   AND sqrt((r.lon - p.lon) * (r.lon - p.lon) + (r.lat - p.lat) * (r.lat - p.lat)) <= 0.0027
  GROUP BY 1, 2, 3)
SELECT k.seq, k.batch_ts, k.train_id, k.route_id, k.lon, k.lat, k.current_status, k.current_stop_id,
       k.event_timestamp, CAST(coalesce(m.mult, 1) AS INTEGER) AS multiplier, c.proximity_count,
       CAST((10 + 50 * c.proximity_count) * coalesce(m.mult, 1) AS BIGINT) AS current_score,
       c.proximity_count >= 2 AS in_zone, 'SAFE' AS potato_status, k.batch_ts AS processed_at
FROM k JOIN c USING (seq, lon, lat) LEFT JOIN m USING (seq, lon, lat)
"""

_SCORED = f"WITH scored AS ({POSITION_SCORING_SQL})"

ZONE_MEMBERSHIP_SQL = f"""
WITH k AS ({_KEPT}), zs AS ({_ZONES})
SELECT DISTINCT k.seq, k.lon, k.lat, z.zone_id, z.multiplier FROM k JOIN zs z ON {_CONTAINS}
"""

ZONE_GEOMETRY_PARSE_SQL = f"""
WITH zs AS ({_ZONES})
SELECT z.zone_id, zs.zone_id IS NOT NULL AS valid,
       CAST(len(zs.rings) AS INTEGER) AS ring_count, CAST(len(zs.rings[1]) AS INTEGER) AS vertex_count,
       list_min(list_transform(zs.rings[1], lambda p: p[1])) AS min_lon,
       list_min(list_transform(zs.rings[1], lambda p: p[2])) AS min_lat,
       list_max(list_transform(zs.rings[1], lambda p: p[1])) AS max_lon,
       list_max(list_transform(zs.rings[1], lambda p: p[2])) AS max_lat
FROM zones z LEFT JOIN zs USING (zone_id)
"""

LIVE_TRACKER_SQL = f"""{_SCORED},
r AS (SELECT * FROM scored WHERE event_timestamp >= (SELECT max(batch_ts) FROM scored) - INTERVAL 600 SECOND)
SELECT train_id, route_id, current_status, current_stop_id, event_timestamp, lon, lat, current_score, in_zone
FROM (SELECT *, row_number() OVER (PARTITION BY train_id
        ORDER BY event_timestamp DESC, batch_ts DESC, seq DESC, lat, lon) AS rn FROM r)
WHERE rn = 1
"""

LEADERBOARD_SQL = f"""WITH live AS ({LIVE_TRACKER_SQL}),
top AS (SELECT * FROM live ORDER BY current_score DESC, train_id LIMIT 10)
SELECT CAST(rank() OVER (ORDER BY current_score DESC) AS INTEGER) AS rank, train_id, route_id, current_score
FROM top
"""

FACT_RETENTION_SQL = f"""{_SCORED}
SELECT * FROM scored WHERE event_timestamp >= (SELECT max(batch_ts) FROM scored) - INTERVAL 600 SECOND
"""

POSITION_ARCHIVE_SQL = f"""{_SCORED}
SELECT to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hour_start, count(*) AS rows,
       count(DISTINCT train_id) AS trains, CAST(sum(current_score) AS BIGINT) AS score_sum,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM scored WHERE event_timestamp < (SELECT max(batch_ts) FROM scored) - INTERVAL 600 SECOND
GROUP BY 1
"""

UNSCORED_POSITIONS_SQL = f"""
SELECT seq, train_id, route_id, lon, lat, current_status, current_stop_id, event_timestamp,
       'SAFE' AS potato_status, 0 AS current_score, false AS in_zone, batch_ts AS processed_at
FROM ({_KEPT})
"""

POSITION_GRID_COUNTS_SQL = f"""{_SCORED}
SELECT CAST(floor(lon * 100) AS BIGINT) AS cell_x, CAST(floor(lat * 100) AS BIGINT) AS cell_y,
       count(*) AS rows, count(DISTINCT train_id) AS trains,
       sum(CASE WHEN in_zone THEN 1 ELSE 0 END) AS crowded, sum(current_score) AS score_sum
FROM scored GROUP BY 1, 2
"""

CROWDING_HOTSPOTS_SQL = f"""{_SCORED},
c AS (SELECT current_stop_id, count(*) AS crowded_rows, count(DISTINCT train_id) AS trains
      FROM scored WHERE in_zone GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY crowded_rows DESC, current_stop_id NULLS LAST) AS INTEGER) AS rank,
       current_stop_id, crowded_rows, trains
FROM c ORDER BY rank LIMIT 10
"""

ROUTE_SCORE_TOTALS_SQL = f"""{_SCORED}
SELECT route_id, date_trunc('hour', batch_ts) AS hour_start, count(*) AS rows, sum(current_score) AS score_sum,
       max(current_score) AS max_score, sum(current_score) / count(*) AS avg_score,
       sum(CASE WHEN in_zone THEN 1 ELSE 0 END) AS crowded
FROM scored GROUP BY 1, 2
"""

CUMULATIVE_TRAIN_SCORES_SQL = f"""{_SCORED},
t AS (SELECT train_id, count(*) AS rows, sum(current_score) AS total_score, max(current_score) AS best_score,
             min(event_timestamp) AS first_event, max(event_timestamp) AS last_event FROM scored GROUP BY 1)
SELECT train_id, rank() OVER (ORDER BY total_score DESC) AS rank, rows, total_score, best_score,
       first_event, last_event
FROM t
"""

TOP_TRAINS_PER_ROUTE_SQL = f"""{_SCORED},
t AS (SELECT route_id, train_id, sum(current_score) AS total_score FROM scored
      WHERE route_id IS NOT NULL GROUP BY 1, 2)
SELECT route_id, CAST(rn AS INTEGER) AS rank, train_id, total_score FROM (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY total_score DESC, train_id) AS rn FROM t)
WHERE rn <= 3
"""

ZONE_SCORE_TOTALS_SQL = f"""{_SCORED},
zs AS ({_ZONES}),
k AS (SELECT DISTINCT seq, lon, lat, train_id, current_score FROM scored),
mem AS (SELECT DISTINCT k.seq, k.lon, k.lat, k.train_id, k.current_score, z.zone_id FROM k JOIN zs z ON {_CONTAINS})
SELECT zone_id, count(DISTINCT seq) AS positions, count(DISTINCT train_id) AS trains,
       sum(current_score) AS score_sum
FROM mem GROUP BY 1
"""

CROWDING_EPISODES_SQL = f"""{_SCORED},
o AS (SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY event_timestamp, batch_ts, seq, lat, lon) AS pos
      FROM scored),
s AS (SELECT *, CASE WHEN in_zone AND NOT coalesce(lag(in_zone) OVER w, false) THEN 1 ELSE 0 END AS start
      FROM o WINDOW w AS (PARTITION BY train_id ORDER BY pos)),
n AS (SELECT *, sum(start) OVER (PARTITION BY train_id ORDER BY pos) AS ep FROM s)
SELECT train_id, CAST(ep AS INTEGER) AS episode_index, min(event_timestamp) AS started,
       max(event_timestamp) AS ended, count(*) AS rows, max(proximity_count) AS peak_count
FROM n WHERE in_zone GROUP BY train_id, ep
"""

TRAIN_SPEEDS_SQL = f"""{_SCORED},
p AS (SELECT train_id, event_timestamp, lat, lon FROM (
        SELECT *, row_number() OVER (PARTITION BY train_id, event_timestamp
                                     ORDER BY batch_ts DESC, seq DESC, lat, lon) AS rn FROM scored)
      WHERE rn = 1),
l AS (SELECT train_id,
             lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(event_timestamp) OVER w AS pev,
             lat, lon, event_timestamp
      FROM p WINDOW w AS (PARTITION BY train_id ORDER BY event_timestamp)),
k AS (SELECT train_id, sqrt(pow((lon - plon) * 111.32 * cos(radians((lat + plat) / 2)), 2)
                          + pow((lat - plat) * 110.574, 2)) AS km,
             (epoch_us(event_timestamp) - epoch_us(pev)) / 3.6e9 AS h FROM l)
SELECT train_id, count(*) AS points, coalesce(sum(km), 0.0) AS total_km, max(km / h) AS max_kmh
FROM k GROUP BY 1
"""

_FAILED = """EXISTS (SELECT 1 FROM sink_outages o
                WHERE b.batch_ts >= o.starts_at AND (o.ends_at IS NULL OR b.batch_ts < o.ends_at))"""

FAILOVER_DELIVERY_SQL = f"""
WITH f AS (SELECT b.batch_ts, {_FAILED} AS failed FROM (SELECT DISTINCT batch_ts FROM vehicle_positions) b),
d AS (SELECT f1.batch_ts,
             (SELECT min(f2.batch_ts) FROM f f2 WHERE NOT f2.failed AND f2.batch_ts >= f1.batch_ts) AS delivered_at
      FROM f f1)
SELECT v.seq, v.batch_ts, d.delivered_at,
       CASE WHEN d.delivered_at IS NOT NULL
            THEN row_number() OVER (PARTITION BY d.delivered_at IS NULL ORDER BY v.batch_ts, v.seq) END
       AS delivery_rank
FROM vehicle_positions v JOIN d USING (batch_ts)
"""

OUTAGE_IMPACT_SQL = f"""
WITH f AS (SELECT b.batch_ts, b.n, {_FAILED} AS failed
           FROM (SELECT batch_ts, count(*) AS n FROM vehicle_positions GROUP BY 1) b),
x AS (
  SELECT o.outage_id,
         (SELECT count(*) FROM f WHERE f.batch_ts >= o.starts_at AND (o.ends_at IS NULL OR f.batch_ts < o.ends_at))
           AS failed_batches,
         (SELECT coalesce(sum(n), 0) FROM f WHERE f.batch_ts >= o.starts_at
            AND (o.ends_at IS NULL OR f.batch_ts < o.ends_at)) AS spooled_rows,
         (SELECT min(batch_ts) FROM f WHERE f.batch_ts >= o.starts_at
            AND (o.ends_at IS NULL OR f.batch_ts < o.ends_at)) AS first_failed,
         (SELECT min(batch_ts) FROM f WHERE NOT failed AND f.batch_ts >= o.starts_at) AS recovered_at
  FROM sink_outages o)
SELECT outage_id, failed_batches, CAST(spooled_rows AS BIGINT) AS spooled_rows, recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failed)) / 1e6 AS max_wait_s
FROM x
"""

BACKLOG_DEPTH_SQL = """
WITH g AS (SELECT batch_id, count(*) AS spooled_rows, count(DISTINCT record) AS distinct_rows,
                  min(spooled_at) AS first_spooled, max(spooled_at) AS last_spooled, max(list_pos) AS lp
           FROM spool_entries GROUP BY 1)
SELECT batch_id, spooled_rows, distinct_rows, first_spooled, last_spooled,
       (SELECT count(*) FROM spool_entries s WHERE s.list_pos <= g.lp) AS depth_after
FROM g
"""

BACKLOG_REPLAY_SQL = r"""
WITH e AS (SELECT batch_id, record, min(list_pos) AS list_pos FROM spool_entries GROUP BY 1, 2),
v AS (SELECT batch_id, list_pos, CASE WHEN json_valid(record) THEN record END AS rec FROM e),
p AS (SELECT batch_id, list_pos, CASE WHEN json_type(rec) = 'OBJECT' THEN rec END AS record,
             coalesce(json_type(rec) = 'OBJECT', false) AS obj FROM v),
q AS (
  SELECT list_pos, batch_id, obj,
         CASE WHEN obj AND json_type(record, '$.train_id') = 'VARCHAR' THEN record ->> '$.train_id' END AS train_id,
         CASE WHEN obj AND json_type(record, '$.route_id') = 'VARCHAR' THEN record ->> '$.route_id' END AS route_id,
         CASE WHEN obj AND json_type(record, '$.current_status') = 'VARCHAR'
              THEN record ->> '$.current_status' END AS current_status,
         CASE WHEN obj AND json_type(record, '$.current_stop_id') = 'VARCHAR'
              THEN record ->> '$.current_stop_id' END AS current_stop_id,
         CASE WHEN obj AND json_type(record, '$.event_timestamp') = 'VARCHAR'
               AND regexp_full_match(record ->> '$.event_timestamp',
                   '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(record ->> '$.event_timestamp' AS TIMESTAMPTZ) END AS event_timestamp,
         CASE WHEN obj AND json_type(record, '$.final_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(record ->> '$.final_lat' AS DOUBLE) END AS final_lat,
         CASE WHEN obj AND json_type(record, '$.final_lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(record ->> '$.final_lon' AS DOUBLE) END AS final_lon
  FROM p),
r AS (SELECT *, obj AND event_timestamp IS NOT NULL AND train_id IS NOT NULL AS ok FROM q)
SELECT list_pos, batch_id,
       CASE WHEN ok THEN row_number() OVER (PARTITION BY ok ORDER BY list_pos) END AS replay_pos,
       CASE WHEN ok THEN 'replayed' ELSE 'rejected' END AS outcome,
       CASE WHEN ok THEN train_id END AS train_id, CASE WHEN ok THEN route_id END AS route_id,
       CASE WHEN ok THEN current_status END AS current_status,
       CASE WHEN ok THEN current_stop_id END AS current_stop_id,
       CASE WHEN ok THEN event_timestamp END AS event_timestamp,
       CASE WHEN ok THEN final_lat END AS final_lat, CASE WHEN ok THEN final_lon END AS final_lon
FROM r
"""

_ROUTE_POINTS = """
  SELECT DISTINCT t.route_id, s.shape_id, s.shape_pt_sequence, s.shape_pt_lon AS s_lon, s.shape_pt_lat AS s_lat
  FROM (SELECT DISTINCT route_id, shape_id FROM trips WHERE shape_id IS NOT NULL) t
  JOIN (SELECT DISTINCT shape_id, shape_pt_sequence, shape_pt_lon, shape_pt_lat FROM shapes) s USING (shape_id)
"""

SHAPE_SNAPPING_SQL = f"""{_SCORED},
p AS (SELECT DISTINCT seq, route_id, lon, lat FROM scored),
rp AS ({_ROUTE_POINTS}),
c AS (SELECT p.seq, p.lon, p.lat, rp.shape_id, rp.shape_pt_sequence,
             sqrt((p.lon - rp.s_lon) * (p.lon - rp.s_lon) + (p.lat - rp.s_lat) * (p.lat - rp.s_lat)) AS distance
      FROM p JOIN rp USING (route_id))
SELECT seq, lon, lat, shape_id, shape_pt_sequence, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY seq, lon, lat ORDER BY distance, shape_id, shape_pt_sequence) AS rn
  FROM c) WHERE rn = 1
"""

OFF_ROUTE_POSITIONS_SQL = f"""{_SCORED},
p AS (SELECT DISTINCT seq, route_id, lon, lat FROM scored),
rp AS ({_ROUTE_POINTS}),
seg AS (
  SELECT route_id, s_lon AS x1, s_lat AS y1, coalesce(x2, s_lon) AS x2, coalesce(y2, s_lat) AS y2 FROM (
    SELECT *, lead(s_lon) OVER w AS x2, lead(s_lat) OVER w AS y2,
           count(*) OVER (PARTITION BY route_id, shape_id) AS n
    FROM rp WINDOW w AS (PARTITION BY route_id, shape_id ORDER BY shape_pt_sequence))
  WHERE x2 IS NOT NULL OR n = 1),
t AS (SELECT p.*, seg.*, CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) = 0 THEN 0.0
        ELSE greatest(0.0, least(1.0, ((p.lon - x1) * (x2 - x1) + (p.lat - y1) * (y2 - y1))
                                     / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END AS f
      FROM p JOIN seg USING (route_id)),
d AS (SELECT seq, route_id, lon, lat,
             min(sqrt(pow(lon - (x1 + f * (x2 - x1)), 2) + pow(lat - (y1 + f * (y2 - y1)), 2))) AS distance
      FROM t GROUP BY 1, 2, 3, 4)
SELECT * FROM d WHERE distance > 0.005
UNION ALL
SELECT seq, route_id, lon, lat, NULL::DOUBLE FROM p WHERE route_id IS NULL OR route_id NOT IN (SELECT route_id FROM seg)
"""

_PAIRS = """
  SELECT DISTINCT r.seq, r.lon, r.lat, p.seq AS near_seq, p.lon AS near_lon, p.lat AS near_lat,
         p.train_id AS near_train_id,
         sqrt((r.lon - p.lon) * (r.lon - p.lon) + (r.lat - p.lat) * (r.lat - p.lat)) AS distance
  FROM k r JOIN k p
    ON (p.batch_ts < r.batch_ts OR (p.batch_ts = r.batch_ts AND p.seq < r.seq))
   AND p.train_id <> r.train_id
   AND p.event_timestamp > r.batch_ts - INTERVAL 120 SECOND
   AND sqrt((r.lon - p.lon) * (r.lon - p.lon) + (r.lat - p.lat) * (r.lat - p.lat)) <= 0.0027
"""

PROXIMITY_PAIRS_SQL = f"""WITH k AS ({_KEPT})
{_PAIRS}
"""

ROUTE_BUNCHING_SQL = f"""WITH k AS ({_KEPT}),
pr AS ({_PAIRS}),
kk AS (SELECT DISTINCT seq, train_id, route_id, current_stop_id FROM k),
b AS (SELECT rk.route_id, right(rk.current_stop_id, 1) AS direction, rk.train_id AS a_train,
             pk.train_id AS b_train, pr.distance
      FROM pr JOIN kk rk ON rk.seq = pr.seq JOIN kk pk ON pk.seq = pr.near_seq
      WHERE rk.route_id = pk.route_id AND right(rk.current_stop_id, 1) = right(pk.current_stop_id, 1)
        AND right(rk.current_stop_id, 1) IN ('N', 'S')),
cnt AS (SELECT route_id, direction, count(*) AS pairs, min(distance) AS worst_distance FROM b GROUP BY 1, 2),
tr AS (SELECT route_id, direction, count(DISTINCT t) AS trains FROM (
         SELECT route_id, direction, a_train AS t FROM b UNION ALL SELECT route_id, direction, b_train FROM b)
       GROUP BY 1, 2)
SELECT route_id, direction, pairs, trains, worst_distance FROM cnt JOIN tr USING (route_id, direction)
"""

ZONE_ENTRY_EVENTS_SQL = f"""{_SCORED},
zs AS ({_ZONES}),
pts AS (SELECT DISTINCT train_id, seq, lon, lat, event_timestamp, batch_ts FROM scored),
o AS (SELECT *, lag(seq) OVER w AS pseq, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat FROM pts
      WINDOW w AS (PARTITION BY train_id ORDER BY event_timestamp, batch_ts, seq, lat, lon)),
mem AS (SELECT DISTINCT k.seq, k.lon, k.lat, z.zone_id FROM (SELECT DISTINCT seq, lon, lat FROM pts) k
        JOIN zs z ON {_CONTAINS})
SELECT o.train_id, m.zone_id, o.seq, o.lon, o.lat, o.event_timestamp AS entered_at
FROM o JOIN mem m ON o.seq = m.seq AND o.lon = m.lon AND o.lat = m.lat
WHERE o.pseq IS NULL OR NOT EXISTS (
  SELECT 1 FROM mem m2 WHERE m2.seq = o.pseq AND m2.lon = o.plon AND m2.lat = o.plat AND m2.zone_id = m.zone_id)
"""

TRAIN_TRAJECTORIES_SQL = f"""{_SCORED}
SELECT train_id, count(*) AS point_count, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       list({{'event_timestamp': event_timestamp, 'lon': lon, 'lat': lat}}
            ORDER BY event_timestamp, batch_ts, seq, lat, lon) AS points
FROM scored GROUP BY 1
"""

LIVE_VIEW_AS_OF_HOURS_SQL = f"""{_SCORED},
span AS (SELECT min(batch_ts) AS lo, max(batch_ts) AS hi FROM scored),
hours AS (SELECT unnest(generate_series(date_trunc('hour', lo), date_trunc('hour', hi), INTERVAL 1 HOUR)) AS h
          FROM span),
valid AS (SELECT h FROM hours, span WHERE h >= lo AND h < hi),
v AS (SELECT valid.h, s.* FROM valid JOIN scored s ON s.batch_ts <= valid.h),
t AS (SELECT h, max(batch_ts) AS newest FROM v GROUP BY h),
r AS (SELECT v.* FROM v JOIN t USING (h) WHERE v.event_timestamp >= t.newest - INTERVAL 600 SECOND)
SELECT h AS as_of, train_id, event_timestamp, lon, lat, current_score, in_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY h, train_id
                               ORDER BY event_timestamp DESC, batch_ts DESC, seq DESC, lat, lon) AS rn FROM r)
WHERE rn = 1
"""

STATION_HOP_DISTANCES_SQL = """
WITH RECURSIVE
o AS (SELECT train_id, current_stop_id AS v,
             lag(current_stop_id) OVER (PARTITION BY train_id ORDER BY event_epoch, batch_ts, seq) AS u
      FROM vehicle_positions WHERE train_id IS NOT NULL AND event_epoch IS NOT NULL),
edges AS (
  SELECT DISTINCT u AS src, v AS dst FROM o WHERE u IS NOT NULL AND u <> '' AND v IS NOT NULL AND v <> '' AND u <> v
  UNION SELECT from_stop_id, to_stop_id FROM transfers WHERE from_stop_id <> to_stop_id
  UNION SELECT stop_id, parent_station FROM stops WHERE parent_station IS NOT NULL
  UNION SELECT parent_station, stop_id FROM stops WHERE parent_station IS NOT NULL),
src AS (SELECT current_stop_id AS node FROM vehicle_positions
        WHERE current_stop_id IS NOT NULL AND current_stop_id <> ''
        GROUP BY 1 ORDER BY count(*) DESC, current_stop_id LIMIT 1),
walk(node, hops) AS (
  SELECT node, 0 FROM src
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.hops < (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)))
SELECT node AS stop_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1
"""

ROUTE_DELAY_PROFILE_SQL = """
WITH r AS (
  SELECT *, lag(current_stop_id) OVER w AS p_stop, lag(current_status) OVER w AS p_status
  FROM vehicle_positions WHERE train_id IS NOT NULL AND event_epoch IS NOT NULL
  WINDOW w AS (PARTITION BY train_id ORDER BY event_epoch, batch_ts, seq)),
m AS (
  SELECT *, sum(CASE WHEN p_status = 'STOPPED_AT' AND p_stop = current_stop_id AND current_status = 'STOPPED_AT'
                     THEN 0 ELSE 1 END) OVER (PARTITION BY train_id ORDER BY event_epoch, batch_ts, seq) AS run
  FROM r),
d AS (
  SELECT arg_min(struct_pack(v := route_id), row(event_epoch, batch_ts, seq)).v AS route_id,
         min(event_epoch) // 3600 AS h, max(event_epoch) - min(event_epoch) AS v
  FROM m WHERE current_status = 'STOPPED_AT' AND current_stop_id <> '' GROUP BY train_id, run),
l AS (
  SELECT route_id, event_epoch // 3600 AS h, epoch_us(batch_ts) - event_epoch * 1000000 AS v
  FROM vehicle_positions WHERE event_epoch IS NOT NULL),
lag_rank AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, h ORDER BY v) AS i, count(*) OVER (PARTITION BY route_id, h) AS n
  FROM l),
dwell_rank AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, h ORDER BY v) AS i, count(*) OVER (PARTITION BY route_id, h) AS n
  FROM d)
SELECT a.route_id, make_timestamp(a.h * 3600000000) AS hour_start, a.n AS reports, a.v / 1e6 AS median_lag_s,
       coalesce(b.n, 0) AS dwells, b.v AS median_dwell_s
FROM lag_rank a LEFT JOIN dwell_rank b
  ON a.route_id IS NOT DISTINCT FROM b.route_id AND a.h = b.h AND b.i = (b.n + 1) // 2
WHERE a.i = (a.n + 1) // 2
"""

TRAIN_POSITIONS_BY_MINUTE_SQL = """
WITH p AS (
  SELECT train_id, event_epoch AS t, latitude AS y, longitude AS x FROM vehicle_positions
  WHERE length(train_id) BETWEEN 1 AND 100 AND event_epoch IS NOT NULL AND latitude <> 0 AND longitude <> 0
  QUALIFY row_number() OVER (PARTITION BY train_id, event_epoch ORDER BY batch_ts DESC, seq DESC) = 1),
legs AS (
  SELECT *, lead(t) OVER w AS t2, lead(y) OVER w AS y2, lead(x) OVER w AS x2 FROM p
  WINDOW w AS (PARTITION BY train_id ORDER BY t)),
minutes AS (
  SELECT *, unnest(range((t // 60 + 1) * 60, t2, 60)) AS m FROM legs WHERE t2 - t <= 300)
SELECT train_id, make_timestamp(t * 1000000) AS minute_start, y AS latitude, x AS longitude, false AS interpolated
FROM p WHERE t % 60 = 0
UNION ALL
SELECT train_id, make_timestamp(m * 1000000), y + (y2 - y) * (m - t) / (t2 - t), x + (x2 - x) * (m - t) / (t2 - t), true
FROM minutes
"""

# Slow moves between dwells within one session, merged where they overlap or touch.
DELAY_INCIDENTS_SQL = _DWELLS + f"""
, sessions AS ({TRAIN_SESSIONS_SQL}),
legs AS (
  SELECT train_id, lag(current_stop_id) OVER w AS from_stop_id, current_stop_id AS to_stop_id,
         lag(depart_epoch) OVER w AS depart, arrive_epoch AS arrive
  FROM dwells WINDOW w AS (PARTITION BY train_id ORDER BY run_index)),
timed AS (
  SELECT *, arrive - depart AS travel_s,
         quantile_disc(arrive - depart, 0.5) OVER (PARTITION BY from_stop_id, to_stop_id) AS median_s
  FROM legs WHERE from_stop_id IS NOT NULL AND from_stop_id <> to_stop_id),
slow AS (
  SELECT t.* FROM timed t WHERE travel_s > 2 * median_s AND EXISTS (
    SELECT 1 FROM sessions s WHERE s.train_id = t.train_id
    AND epoch(s.session_start) <= t.depart AND epoch(s.session_end) >= t.arrive)),
marked AS (
  SELECT *, CASE WHEN depart <= max(arrive) OVER (
    PARTITION BY from_stop_id, to_stop_id ORDER BY depart, arrive, train_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS start FROM slow),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY from_stop_id, to_stop_id ORDER BY depart, arrive, train_id
                             ROWS UNBOUNDED PRECEDING) AS incident FROM marked)
SELECT from_stop_id, to_stop_id, to_timestamp(min(depart)) AS started, to_timestamp(max(arrive)) AS ended,
       count(DISTINCT train_id) AS trains, CAST(sum(travel_s - median_s) AS BIGINT) AS lost_s
FROM numbered GROUP BY from_stop_id, to_stop_id, incident
"""

# Each live train followed from its last dwell along its route's most frequent next stops.
ARRIVAL_BOARD_SQL = f"""
WITH RECURSIVE live AS ({LIVE_TRACKER_SQL}),
stays AS ({_DWELLS} SELECT d.*, n.route_id FROM dwells d JOIN n USING (train_id, run_index) WHERE n.start = 1),
legs AS (
  SELECT lag(route_id) OVER w AS route_id, lag(current_stop_id) OVER w AS from_stop_id, current_stop_id AS to_stop_id,
         arrive_epoch - lag(arrive_epoch) OVER w AS step_s
  FROM stays WINDOW w AS (PARTITION BY train_id ORDER BY run_index)),
steps AS (
  SELECT route_id, from_stop_id, to_stop_id, CAST(quantile_disc(step_s, 0.5) AS BIGINT) AS step_s
  FROM legs WHERE route_id IS NOT NULL AND from_stop_id <> to_stop_id GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY route_id, from_stop_id ORDER BY count(*) DESC, to_stop_id) = 1),
path AS (
  SELECT l.train_id, l.route_id, s.current_stop_id AS stop_id, s.arrive_epoch AS at, 0 AS pos, [s.current_stop_id] AS seen
  FROM live l JOIN stays s USING (train_id) WHERE l.route_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.train_id ORDER BY s.run_index DESC) = 1
  UNION ALL
  SELECT p.train_id, p.route_id, s.to_stop_id, p.at + s.step_s, p.pos + 1, list_append(p.seen, s.to_stop_id)
  FROM path p JOIN steps s ON s.route_id = p.route_id AND s.from_stop_id = p.stop_id
  WHERE NOT list_contains(p.seen, s.to_stop_id)),
reached AS (
  SELECT p.train_id, p.pos FROM path p JOIN live l ON l.train_id = p.train_id AND l.current_stop_id = p.stop_id)
SELECT p.stop_id, CAST(row_number() OVER (PARTITION BY p.stop_id ORDER BY p.at, p.train_id) AS INTEGER) AS rank,
       p.train_id, p.route_id, to_timestamp(p.at) AS expected_at
FROM path p LEFT JOIN reached r USING (train_id)
WHERE p.pos > 0 AND p.pos >= coalesce(r.pos, 0)
QUALIFY row_number() OVER (PARTITION BY p.stop_id ORDER BY p.at, p.train_id) <= 3
"""

ORACLES = {
    "delay_incidents": DELAY_INCIDENTS_SQL,
    "route_delay_profile": ROUTE_DELAY_PROFILE_SQL,
    "train_positions_by_minute": TRAIN_POSITIONS_BY_MINUTE_SQL,
    "located_positions": LOCATED_POSITIONS_SQL,
    "staging_validation": STAGING_VALIDATION_SQL,
    "route_hourly_activity": ROUTE_HOURLY_ACTIVITY_SQL,
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "duplicate_update_report": DUPLICATE_UPDATE_REPORT_SQL,
    "train_route_conflicts": TRAIN_ROUTE_CONFLICTS_SQL,
    "train_reporting_gaps": TRAIN_REPORTING_GAPS_SQL,
    "busiest_stops": BUSIEST_STOPS_SQL,
    "fallback_report": FALLBACK_REPORT_SQL,
    "micro_batch_stats": MICRO_BATCH_STATS_SQL,
    "stop_dwell_times": STOP_DWELL_TIMES_SQL,
    "segment_travel_times": SEGMENT_TRAVEL_TIMES_SQL,
    "stop_headways": STOP_HEADWAYS_SQL,
    "train_sessions": TRAIN_SESSIONS_SQL,
    "static_feed_validation": STATIC_FEED_VALIDATION_SQL,
    "stop_location_audit": STOP_LOCATION_AUDIT_SQL,
    "position_scoring": POSITION_SCORING_SQL,
    "zone_membership": ZONE_MEMBERSHIP_SQL,
    "zone_geometry_parse": ZONE_GEOMETRY_PARSE_SQL,
    "live_tracker": LIVE_TRACKER_SQL,
    "leaderboard": LEADERBOARD_SQL,
    "fact_retention": FACT_RETENTION_SQL,
    "position_archive": POSITION_ARCHIVE_SQL,
    "unscored_positions": UNSCORED_POSITIONS_SQL,
    "failover_delivery": FAILOVER_DELIVERY_SQL,
    "outage_impact": OUTAGE_IMPACT_SQL,
    "backlog_depth": BACKLOG_DEPTH_SQL,
    "backlog_replay": BACKLOG_REPLAY_SQL,
    "shape_snapping": SHAPE_SNAPPING_SQL,
    "off_route_positions": OFF_ROUTE_POSITIONS_SQL,
    "proximity_pairs": PROXIMITY_PAIRS_SQL,
}
