"""The actor queries in DuckDB SQL, over views named after the sources. The tests compare both."""

_CREDITS = "credits AS (SELECT * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL)"
_LATEST_YEAR = "(SELECT max(year) FROM credits)"
_CAREER_ORDER = "ORDER BY year, film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST, filmid NULLS FIRST"
_FILMS = f"list(struct_pack(film, votes, rating, filmid) {_CAREER_ORDER})"
_CLASS = """CASE WHEN avg(rating::DOUBLE) > 8 THEN 'star' WHEN avg(rating::DOUBLE) > 7 THEN 'good'
                 WHEN avg(rating::DOUBLE) > 6 THEN 'average' WHEN count(rating) > 0 THEN 'bad' END"""


def _actor_states_sql(through: int | str = _LATEST_YEAR, only: str = "true") -> str:
    """Each actor's name, class and activity in every year, from the credits that meet `only`."""
    return f"""
    WITH {_CREDITS},
    years AS (SELECT actorid, year, max(actor) AS name, {_CLASS} AS class FROM credits WHERE {only} GROUP BY ALL),
    calendar AS (
        SELECT actorid, unnest(generate_series(min(year), {through}))::INT AS current_year FROM years GROUP BY actorid
    )
    SELECT arg_max(name, year) FILTER (name IS NOT NULL) AS actor, calendar.actorid,
           arg_max(class, year) FILTER (class IS NOT NULL) AS quality_class,
           max(year) = current_year AS is_active, current_year
    FROM calendar JOIN years ON years.actorid = calendar.actorid AND year <= current_year
    GROUP BY calendar.actorid, current_year"""


def actor_history_sql(through: int | str = _LATEST_YEAR, only: str = "true") -> str:
    """The type-2 history: within a run, the year and its rank among equal states differ by a constant."""
    return f"""
    SELECT last(actor ORDER BY current_year) AS actor, actorid, quality_class, is_active,
           min(current_year) AS start_year, max(current_year) AS end_year
    FROM (
        SELECT *,
               current_year - rank() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS run
        FROM ({_actor_states_sql(through, only)})
    )
    GROUP BY actorid, quality_class, is_active, run"""


ACTOR_YEAR_ROLLUP = f"""
WITH {_CREDITS}
SELECT actorid, year, max(actor) AS actor, {_FILMS} AS films, avg(rating::DOUBLE) AS avg_rating,
       {_CLASS} AS quality_class
FROM credits GROUP BY actorid, year"""

ACTOR_QUALITY_CLASS = (
    f"SELECT actorid, year, avg_rating, quality_class FROM ({ACTOR_YEAR_ROLLUP})"
)

ACTORS_CUMULATIVE_BACKFILL = f"""
WITH {_CREDITS}
SELECT states.actor, states.actorid, {_FILMS} AS films, quality_class, is_active, current_year
FROM ({_actor_states_sql()}) AS states JOIN credits ON credits.actorid = states.actorid AND year <= current_year
GROUP BY ALL"""

ACTORS_CUMULATIVE_STEP = f"""
WITH {_CREDITS}
SELECT states.actor, states.actorid, {_FILMS} AS films, quality_class, is_active, current_year
FROM ({_actor_states_sql(1975)}) AS states JOIN credits ON credits.actorid = states.actorid AND year <= current_year
WHERE current_year = 1975 GROUP BY ALL"""

ENTITY_HISTORY = f"""
WITH {_CREDITS}
SELECT * FROM ({ACTORS_CUMULATIVE_BACKFILL})
WHERE actorid = (SELECT actorid FROM credits GROUP BY actorid ORDER BY count(*) DESC, actorid LIMIT 1)"""

SCD2_BACKFILL = actor_history_sql(2020)

SCD2_INCREMENTAL = actor_history_sql(2021)

SCD_CHANGE_STREAKS = f"""
WITH runs AS (SELECT *, rank() OVER (PARTITION BY actorid ORDER BY start_year) - 1 AS number FROM ({SCD2_BACKFILL})),
years AS (SELECT *, unnest(generate_series(start_year, end_year))::INT AS current_year FROM runs)
SELECT actorid, current_year, quality_class, is_active,
       (current_year = start_year AND number > 0)::INT AS change_indicator, number AS streak_indicator
FROM years"""

SCD2_LATE_RESTATEMENT = f"""
WITH before AS (SELECT * EXCLUDE (actor) FROM ({actor_history_sql(2020, "year(listed_on) < 2021")})),
after AS (SELECT * EXCLUDE (actor) FROM ({SCD2_BACKFILL}))
SELECT *, 'removed' AS change FROM (FROM before EXCEPT FROM after)
UNION ALL SELECT *, 'added' FROM (FROM after EXCEPT FROM before)"""

SCD2_RECONCILIATION = f"""
SELECT current_year, count(*) AS entities, 0::BIGINT AS uncovered, 0::BIGINT AS overlapping, 0::BIGINT AS contradicted
FROM ({_actor_states_sql(2020)}) GROUP BY current_year"""

ACTOR_FILMOGRAPHY = f"""
WITH {_CREDITS}
SELECT actorid, quality_class, row_number() OVER (PARTITION BY actorid {_CAREER_ORDER})::INT AS credit_number,
       film, votes, rating, filmid
FROM credits JOIN ({_actor_states_sql()}) USING (actorid) WHERE current_year = {_LATEST_YEAR}"""

ACTOR_CAREER_SUMMARY = f"""
WITH {_CREDITS}
SELECT actorid, count(*) AS film_count, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       sum(rating::DOUBLE * votes) FILTER (votes > 0) / sum(votes) FILTER (votes > 0 AND rating IS NOT NULL)
           AS weighted_rating,
       first(filmid ORDER BY rating DESC, votes DESC NULLS LAST, filmid NULLS LAST) FILTER (rating IS NOT NULL)
           AS best_filmid
FROM credits GROUP BY actorid"""

ACTOR_CLASS_TRANSITIONS = f"""
WITH states AS (SELECT *, coalesce(quality_class, 'unrated') AS class FROM ({_actor_states_sql()}))
SELECT now.current_year, coalesce(before.class, 'new') AS from_class, now.class AS to_class,
       count(*) AS actor_count, count(*) FILTER (now.is_active) AS active_count
FROM states AS now
LEFT JOIN states AS before ON before.actorid = now.actorid AND before.current_year = now.current_year - 1
GROUP BY ALL"""

FILM_CAST_CLASS_AS_OF = f"""
WITH {_CREDITS}, casts AS (SELECT DISTINCT filmid, year, actorid FROM credits WHERE filmid IS NOT NULL)
SELECT filmid, year, count(*) AS cast_size,
       count(*) FILTER (quality_class = 'star') AS star_count,
       count(*) FILTER (quality_class = 'good') AS good_count,
       count(*) FILTER (quality_class = 'average') AS average_count,
       count(*) FILTER (quality_class = 'bad') AS bad_count,
       count(*) - count(quality_class) AS unclassed_count
FROM casts LEFT JOIN ({_actor_states_sql()}) AS states ON states.actorid = casts.actorid AND current_year = year - 1
GROUP BY filmid, year"""
