-- uses: stays
WITH station_states AS (
    SELECT site, station_id, moment, (sum(sum(stay)) OVER station > 0)::INT AS occupied,
           (sum(sum(charge)) OVER station > 0)::INT AS charging
    FROM (SELECT site, station_id, unnest([arrival, charged, departure]) AS moment,
                 unnest([1, 0, -1]) AS stay, unnest([1, -1, 0]) AS charge FROM stays)
    GROUP BY site, station_id, moment
    WINDOW station AS (PARTITION BY site, station_id ORDER BY moment)
),
changes AS (
    SELECT site, moment, occupied - lag(occupied, 1, 0) OVER station AS taken,
           charging - lag(charging, 1, 0) OVER station AS started,
           count(DISTINCT station_id) OVER (PARTITION BY site) AS stations
    FROM station_states
    WINDOW station AS (PARTITION BY site, station_id ORDER BY moment)
),
site_states AS (
    SELECT site, stations, moment, sum(taken) AS change, sum(sum(taken)) OVER in_time AS occupied,
           sum(sum(started)) OVER in_time AS charging, lead(moment) OVER in_time - moment AS lasts
    FROM changes GROUP BY site, stations, moment
    WINDOW in_time AS (PARTITION BY site ORDER BY moment)
)
SELECT site, stations, max(occupied)::BIGINT AS peak_occupied,
       to_timestamp(first(moment ORDER BY occupied DESC, moment)) AS peak_at_utc,
       coalesce(sum(lasts) FILTER (occupied = stations), 0) / 3600 AS full_hours,
       count(*) FILTER (occupied = stations AND change > 0) AS full_spells,
       coalesce(sum(lasts) FILTER (occupied = stations AND charging < stations), 0) / 3600
           AS blocked_hours
FROM site_states
GROUP BY site, stations
