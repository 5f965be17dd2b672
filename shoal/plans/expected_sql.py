"""Independent SQL statements (DuckDB dialect) of what the queries compute.

They restate each query's definition directly over the source tables, registered as views
under their own names, and serve as the tests' second opinion on the Spark plans. They are
written for clarity, not speed: rules are looked up with correlated subqueries, text helpers
with list functions.
"""

from __future__ import annotations


def rule(ruleset: str, value: str) -> str:
    """The ruleset applied to ``value``: first matching rule by priority, else the value
    (policy ``keep``) or NULL."""
    return (
        "COALESCE((SELECT {'t': r.target} FROM recode_rules r WHERE r.ruleset = '" + ruleset +
        "' AND ((r.kind = 'exact' AND r.pattern = (" + value + ")) OR (r.kind = 'regex' AND "
        "regexp_matches((" + value + "), r.pattern))) ORDER BY r.priority LIMIT 1), "
        "{'t': CASE WHEN (SELECT min(unmatched) FROM recode_rules WHERE ruleset = '" + ruleset +
        "') = 'keep' THEN CAST((" + value + ") AS VARCHAR) END}).t")


def patch(ruleset: str, key: str, current: str) -> str:
    return (
        "COALESCE((SELECT {'t': r.target} FROM recode_rules r WHERE r.ruleset = '" + ruleset +
        "' AND ((r.kind = 'exact' AND r.pattern = (" + key + ")) OR (r.kind = 'regex' AND "
        "regexp_matches((" + key + "), r.pattern))) ORDER BY r.priority LIMIT 1), "
        "{'t': " + current + "}).t")


def norm(x: str) -> str:
    inner = ("trim(regexp_replace(regexp_replace(replace(" + x + ", '''', ''), '(?i)k-42', "
             "'K42', 'g'), '[^A-Za-z0-9]+', ' ', 'g'))")
    return ("array_to_string(list_transform(string_split(" + inner + ", ' '), "
            "lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def title(x: str) -> str:
    return ("(SELECT array_to_string(list_transform(l, lambda c, i: CASE WHEN i = 1 OR "
            "regexp_matches(l[i-1], '[\\s\\-/(,]') THEN upper(c) ELSE c END), '') "
            "FROM (SELECT string_split(lower(" + x + "), '') AS l))")


def sort_chars(x: str) -> str:
    return "array_to_string(list_sort(string_split(" + x + ", '')), '')"


def collapse(x: str) -> str:
    return ("(SELECT array_to_string(list_filter(l, lambda c, i: i = 1 OR c <> l[i-1]), '') "
            "FROM (SELECT string_split(" + x + ", '') AS l))")


def digits(x: str, dtype: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS {dtype}) END"


CLEAN_CURRENT_SURVEYS = f"""
SELECT survey_id, date, flow, weather, section_name,
       TRY_CAST({rule('section_number', 'section_name')} AS INTEGER) AS section_number,
       units_covered, turbidity, temperature, visibility, survey_type
FROM (
  SELECT SurveyID AS survey_id, Date AS date, Flow AS flow,
         {rule('weather_current', 'WeatherCode')} AS weather,
         {rule('section_current', norm('SectionName'))} AS section_name,
         UnitsCovered AS units_covered, Turbidity AS turbidity, Temperature AS temperature,
         Visibility AS visibility, SurveyType AS survey_type
  FROM snorkel_surveys) s
"""

CLEAN_EARLY_SURVEYS = f"""
SELECT s.SurveyID AS survey_id, s.Date AS date, s.RiverFlow AS flow,
       lower({rule('section_early', title('s.Location'))}) AS section_name,
       lower(s.SurveyType) AS survey_type, lower(s.SectionType) AS section_type,
       s.Units AS units_covered, s.Visibility AS visibility, s.Temperature AS temperature,
       lower(w.Weather) AS weather
FROM snorkel_surveys_early s LEFT JOIN weather_codes w ON w.WeatherCode = s.WeatherCode
"""

_CURRENT_COVER = rule("cover_current", sort_chars("upper(f.ICover)"))

CLEAN_CURRENT_OBSERVATIONS = f"""
SELECT observation_id, survey_id, unit, count, species, run, clipped, fork_length, size_class,
       substrate,
       CASE WHEN lwd IS NULL THEN NULL
            WHEN lwd > 0 THEN {collapse("'C' || COALESCE(cover, 'NA')")}
            ELSE '' END AS instream_cover,
       overhead_cover, channel_geomorphic_unit, depth
FROM (
  SELECT f.ObsID AS observation_id, f.SID AS survey_id, {rule('unit_current', 'f.Unit')} AS unit,
         f.Count AS count, lower({rule('species_current', 'c.Species')}) AS species,
         {rule('run_current', 'c.Species')} AS run,
         TRY_CAST({rule('clipped_current', 'c.Species')} AS BOOLEAN) AS clipped,
         f.EstSize AS fork_length, f.SizeClass AS size_class,
         {digits(rule('substrate_current', sort_chars('f.Substrate')))} AS substrate,
         {_CURRENT_COVER} AS cover, f.LWD AS lwd, f.OCover AS overhead_cover,
         {rule('habitat_current', 'f.HydrologyCode')} AS channel_geomorphic_unit,
         f.WaterDepthM AS depth
  FROM fish_counts f LEFT JOIN species_codes c ON c.SpeciesCode = f.Species) x
"""

CLEAN_EARLY_OBSERVATIONS = f"""
SELECT * FROM (
  SELECT f.ObsID AS observation_id, f.SurveyID AS survey_id,
         {rule('unit_early', 'upper(f.Unit)')} AS unit, f.Number AS count,
         lower({rule('species_early', 't.CommonName')}) AS species,
         {rule('run_early', 't.CommonName')} AS run,
         TRY_CAST({rule('clipped_early', 't.CommonName')} AS BOOLEAN) AS clipped,
         f.FL AS fork_length, f.HUCsubstrate AS substrate,
         {rule('cover_early', sort_chars('upper(f.HUCicover)'))} AS instream_cover,
         {digits("trim(" + rule('overhead_early', 'f.HUCocover') + ")", 'INTEGER')}
           AS overhead_cover,
         lower({rule('habitat_early', 'f.HUCunit')}) AS channel_geomorphic_unit,
         f.Depth AS depth, f.Velocity AS velocity
  FROM fish_counts_early f LEFT JOIN species_taxa t ON t.OrganismCode = f.Species) x
WHERE unit IS NOT NULL
"""

_SURVEY_UNION = f"""
  u AS (
    SELECT CAST(survey_id AS VARCHAR) || '_historical' AS survey_id, date, survey_type,
           NULL::INTEGER AS section_number, flow, weather, NULL::DOUBLE AS turbidity,
           temperature, visibility
    FROM ({CLEAN_EARLY_SURVEYS}) e
    UNION ALL
    SELECT CAST(survey_id AS VARCHAR) || '_current', date, survey_type, section_number, flow,
           weather, turbidity, temperature, visibility
    FROM ({CLEAN_CURRENT_SURVEYS}) c),
  st AS (SELECT DISTINCT section_number, lower(trim(section_type)) AS section_type
         FROM section_units),
  pre AS (SELECT u.*, st.section_type FROM u LEFT JOIN st
          ON u.section_number IS NOT DISTINCT FROM st.section_number
          WHERE u.date IS NOT NULL)
"""

SURVEY_CHARACTERISTICS = f"""
WITH {_SURVEY_UNION}
SELECT DISTINCT survey_id, date,
       COALESCE(survey_type, CASE WHEN year(date) >= 2001 THEN 'unit' END) AS survey_type,
       COALESCE(section_type, CASE WHEN year(date) >= 2015 THEN 'random' END) AS section_type,
       flow, weather, turbidity, temperature, visibility
FROM pre
"""

_MULTI_UNIT = "('77-80', '446/449', '12, 13', '200-203', '88 & 89', '310/311')"

_OBSERVATION_UNION = f"""
  ou AS (
    SELECT observation_id, CAST(survey_id AS VARCHAR) || '_historical' AS survey_id, unit,
           count, species, fork_length, NULL::VARCHAR AS size_class, clipped, substrate,
           instream_cover, overhead_cover, channel_geomorphic_unit, depth, velocity
    FROM ({CLEAN_EARLY_OBSERVATIONS}) e
    UNION ALL
    SELECT observation_id, CAST(survey_id AS VARCHAR) || '_current', unit, count, species,
           fork_length, size_class, clipped, substrate, instream_cover, overhead_cover,
           channel_geomorphic_unit, depth, NULL::DOUBLE
    FROM ({CLEAN_CURRENT_OBSERVATIONS}) c),
  op AS (
    SELECT observation_id, survey_id, unit, COALESCE(count, 0) AS count,
           {patch('observation_species_patch', 'CAST(observation_id AS VARCHAR)', 'species')}
             AS species,
           fork_length, size_class, clipped, substrate, instream_cover, overhead_cover,
           lower(channel_geomorphic_unit) AS channel_geomorphic_unit, depth, velocity
    FROM ou WHERE unit IS NULL OR unit NOT IN {_MULTI_UNIT}),
  sc AS (SELECT survey_id, min(date) AS date FROM ({SURVEY_CHARACTERISTICS}) s GROUP BY 1)
"""

FISH_OBSERVATIONS = f"""
WITH {_OBSERVATION_UNION}
SELECT DISTINCT op.observation_id, op.survey_id, sc.date, op.unit, op.count, op.species,
       op.fork_length, op.size_class, op.clipped, op.substrate, op.instream_cover,
       op.overhead_cover, op.channel_geomorphic_unit, op.depth, op.velocity
FROM op JOIN sc ON sc.survey_id = op.survey_id
"""

LOCATIONS_LOOKUP = """
SELECT CAST(c.unit AS VARCHAR) AS unit, c.unit_sub_level, m.Channel AS channel_type,
       m.RiverMile AS river_mile, c.area_sq_m, c.latitude, c.longitude
FROM unit_centroids c LEFT JOIN river_mile_units m ON m.SnorkelSections = CAST(c.unit AS VARCHAR)
"""

PUBLISHED_TABLES = {"survey_characteristics": SURVEY_CHARACTERISTICS,
                    "fish_observations": FISH_OBSERVATIONS, "locations_lookup": LOCATIONS_LOOKUP}


# ---------------------------------------------------------------------------- derived reports
# Each statement below restates one report over the published tables above (as common table
# expressions) or over the raw sources.

def _with_published(body: str) -> str:
    return (f"WITH sc AS ({SURVEY_CHARACTERISTICS}), fo AS ({FISH_OBSERVATIONS}), "
            f"ll AS ({LOCATIONS_LOOKUP}) {body}")


def _tokens(x: str) -> str:
    """Unit-list tokens: split at commas, spaces and hyphens, empty tokens dropped."""
    return f"list_filter(regexp_split_to_array({x}, '[, -]'), lambda t: t <> '')"


def _ring(coords: str) -> str:
    """The vertex tokens of a ring text."""
    return f"list_filter(regexp_split_to_array({coords}, '\\s+'), lambda t: t <> '')"


MULTI_UNIT_LABELS = _MULTI_UNIT

EXCLUDE_MULTI_UNIT_LABELS = f"""
SELECT ObsID, SID, Unit, Species, Count FROM fish_counts
WHERE Unit IS NULL OR Unit NOT IN {_MULTI_UNIT}
"""

OVERHEAD_COVER_NUMERIC = f"""
SELECT ObsID AS observation_id, HUCocover AS raw,
       {digits("trim(" + rule('overhead_early', 'HUCocover') + ")", 'INTEGER')} AS overhead_cover
FROM fish_counts_early
"""

HABITAT_RECODE = f"""
SELECT 'current' AS source, lower({rule('habitat_current', 'HydrologyCode')}) AS habitat,
       count(*) AS rows
FROM fish_counts GROUP BY ALL
UNION ALL
SELECT 'historical', lower({rule('habitat_early', 'HUCunit')}), count(*)
FROM fish_counts_early GROUP BY ALL
"""

CANONICAL_COVER_CODES = f"""
SELECT ICover AS raw, {rule('cover_current', sort_chars('upper(ICover)'))} AS cover,
       count(*) AS rows
FROM fish_counts WHERE ICover IS NOT NULL GROUP BY ICover
"""

CANONICAL_SUBSTRATE = f"""
SELECT raw, {digits(rule('substrate_current', sort_chars('raw')))} AS substrate, rows
FROM (SELECT Substrate AS raw, count(*) AS rows FROM fish_counts
      WHERE Substrate IS NOT NULL GROUP BY Substrate) s
"""

WOODY_DEBRIS_COVER = f"""
SELECT observation_id, lwd, cover,
       CASE WHEN lwd IS NULL THEN NULL
            WHEN lwd > 0 THEN {collapse("'C' || COALESCE(cover, 'NA')")}
            ELSE '' END AS merged,
       CASE WHEN lwd > 0 THEN array_to_string(list_sort(list_distinct(
                string_split(COALESCE(cover, '') || 'C', ''))), '')
            ELSE cover END AS merged_set
FROM (SELECT ObsID AS observation_id, LWD AS lwd,
             {rule('cover_current', sort_chars('upper(ICover)'))} AS cover
      FROM fish_counts) x
"""

NORMALIZE_UNITS = f"""
SELECT 'current' AS source, Unit AS raw_unit, {rule('unit_current', 'Unit')} AS unit,
       count(*) AS rows
FROM fish_counts GROUP BY ALL
UNION ALL
SELECT 'historical', Unit, {rule('unit_early', 'upper(Unit)')}, count(*)
FROM fish_counts_early GROUP BY ALL
"""

SPLIT_UNIT_SUFFIX = """
SELECT raw,
       CASE WHEN regexp_full_match(upper(raw), '[0-9]+[A-Z]') THEN raw[1:length(raw) - 1]
            ELSE raw END AS unit,
       CASE WHEN regexp_full_match(upper(raw), '[0-9]+[A-Z]') THEN upper(raw[length(raw):])
            END AS sub_level
FROM (SELECT Unit AS raw FROM fish_counts UNION SELECT Unit FROM fish_counts_early) u
WHERE raw IS NOT NULL
"""

SECTION_MEMBERSHIP = """
SELECT unit, section_name, section_number,
       CASE WHEN section_number BETWEEN 1 AND 20 THEN 'permanent' ELSE 'random' END
         AS membership,
       lower(trim(section_type)) AS recorded_type,
       (CASE WHEN section_number BETWEEN 1 AND 20 THEN 'permanent' ELSE 'random' END)
         = lower(trim(section_type)) AS agrees
FROM section_units
"""

SPECIES_DECOMPOSE = f"""
SELECT SpeciesCode AS code, Species AS label,
       lower({rule('species_current', 'Species')}) AS species,
       {rule('run_current', 'Species')} AS run,
       TRY_CAST({rule('clipped_current', 'Species')} AS BOOLEAN) AS clipped
FROM species_codes
"""

WEATHER_DECODE = f"""
SELECT 'current' AS source, WeatherCode AS raw, {rule('weather_current', 'WeatherCode')}
         AS weather, count(*) AS rows
FROM snorkel_surveys GROUP BY ALL
UNION ALL
SELECT 'historical', s.WeatherCode, lower(w.Weather), count(*)
FROM snorkel_surveys_early s LEFT JOIN weather_codes w ON w.WeatherCode = s.WeatherCode
GROUP BY ALL
"""

SECTION_NAME_CLEANING = f"""
SELECT raw, normalised, section_name,
       TRY_CAST({rule('section_number', 'section_name')} AS INTEGER) AS section_number, rows
FROM (SELECT raw, normalised, {rule('section_current', 'normalised')} AS section_name, rows
      FROM (SELECT SectionName AS raw, {norm('SectionName')} AS normalised, count(*) AS rows
            FROM snorkel_surveys WHERE SectionName IS NOT NULL GROUP BY SectionName) a) b
"""

UNITS_MISSING_FROM_LOOKUP = """
SELECT unit, count(*) AS rows
FROM (SELECT Unit AS unit FROM fish_counts UNION ALL SELECT Unit FROM fish_counts_early) u
WHERE unit IS NOT NULL
  AND unit NOT IN (SELECT unit FROM section_units WHERE unit IS NOT NULL)
GROUP BY unit
"""

_VERTICES = f"""
  polys AS (
    SELECT CAST(row_number() OVER (ORDER BY name, coords) AS INTEGER) AS polygon_id, name,
           coords
    FROM (SELECT name, Polygon.outerBoundaryIs.LinearRing.coordinates AS coords
          FROM section_polygons) p),
  verts AS (
    SELECT polygon_id, name, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position,
           unnest(toks) AS tok
    FROM (SELECT polygon_id, name, {_ring('coords')} AS toks FROM polys) q),
  v AS (
    SELECT polygon_id, name, position,
           CAST(string_split(tok, ',')[1] AS DOUBLE) AS lon,
           CAST(string_split(tok, ',')[2] AS DOUBLE) AS lat
    FROM verts)
"""

POLYGON_VERTICES = f"WITH {_VERTICES} SELECT polygon_id, name, position, lon, lat FROM v"

SECTION_VERTEX_MEAN = f"""
WITH {_VERTICES}
SELECT name, avg(lon) AS longitude, avg(lat) AS latitude, count(*) AS vertices
FROM v GROUP BY name
"""

_PAIRS = """
  pr AS (
    SELECT a.polygon_id, a.name, a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
    FROM pts a JOIN pts b ON a.polygon_id = b.polygon_id
     AND b.position = CASE WHEN a.position = a.n THEN 1 ELSE a.position + 1 END)
"""

POLYGON_AREA = f"""
WITH {_VERTICES},
  merc AS (SELECT polygon_id, name, position, count(*) OVER (PARTITION BY polygon_id) AS n,
                  6378137 * radians(lon) AS mx,
                  6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS my
           FROM v),
  -- coordinates taken relative to each ring's first vertex (the area does not change)
  pts AS (SELECT m.polygon_id, m.name, m.position, m.n, m.mx - f.mx AS x, m.my - f.my AS y
          FROM merc m JOIN merc f ON f.polygon_id = m.polygon_id AND f.position = 1),
  {_PAIRS},
  lat AS (SELECT polygon_id, avg(lat) AS mean_lat
          FROM (SELECT DISTINCT polygon_id, lon, lat FROM v) d GROUP BY polygon_id),
  ar AS (SELECT polygon_id, name, abs(sum(x0 * y1 - x1 * y0)) / 2 AS area_sq_m
         FROM pr GROUP BY polygon_id, name)
SELECT ar.polygon_id, ar.name, ar.area_sq_m,
       ar.area_sq_m * pow(cos(radians(lat.mean_lat)), 2) AS ground_sq_m
FROM ar JOIN lat USING (polygon_id)
"""

POLYGON_CENTROID = f"""
WITH {_VERTICES},
  pts AS (SELECT polygon_id, name, position, count(*) OVER (PARTITION BY polygon_id) AS n,
                 lon AS x, lat AS y FROM v),
  {_PAIRS}
SELECT polygon_id, name,
       sum((x0 + x1) * (x0 * y1 - x1 * y0)) / (3 * sum(x0 * y1 - x1 * y0)) AS longitude,
       sum((y0 + y1) * (x0 * y1 - x1 * y0)) / (3 * sum(x0 * y1 - x1 * y0)) AS latitude
FROM pr GROUP BY polygon_id, name
"""

FILL_LOCATION_COORDINATES = f"""
WITH {_VERTICES},
  coarse AS (SELECT name, avg(lat) AS lat, avg(lon) AS lon FROM v GROUP BY name),
  fine AS (SELECT CAST(unit AS VARCHAR) AS unit, avg(latitude) AS lat, avg(longitude) AS lon
           FROM unit_centroids GROUP BY 1)
SELECT s.unit, s.section_name, COALESCE(f.lat, c.lat) AS latitude,
       COALESCE(f.lon, c.lon) AS longitude,
       CASE WHEN f.unit IS NOT NULL THEN 'unit' WHEN c.name IS NOT NULL THEN 'section' END
         AS source
FROM section_units s LEFT JOIN fine f ON f.unit = s.unit
LEFT JOIN coarse c ON c.name = s.section_name
WHERE s.unit IS NOT NULL
"""

COUNT_DISTINCT_UNITS = _with_published("""
SELECT count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) AS distinct_units,
       count(DISTINCT unit) AS non_null_units, count(*) - count(unit) AS null_rows
FROM fo
""")

DUPLICATE_SURVEY_KEYS = """
WITH c AS (SELECT 'current' AS source, SurveyID, count(*) AS n FROM snorkel_surveys
           GROUP BY SurveyID HAVING count(*) > 1
           UNION ALL
           SELECT 'historical', SurveyID, count(*) FROM snorkel_surveys_early
           GROUP BY SurveyID HAVING count(*) > 1),
  d AS (SELECT 'current' AS source, SurveyID, count(*) AS k
        FROM (SELECT DISTINCT * FROM snorkel_surveys) x GROUP BY SurveyID
        UNION ALL
        SELECT 'historical', SurveyID, count(*)
        FROM (SELECT DISTINCT * FROM snorkel_surveys_early) y GROUP BY SurveyID)
SELECT c.source, c.SurveyID AS survey_id, c.n, d.k = 1 AS identical
FROM c JOIN d USING (source, SurveyID)
"""

SPECIES_FREQUENCY = _with_published("""
SELECT CASE WHEN survey_id LIKE '%\\_historical' ESCAPE '\\' THEN 'historical'
            ELSE 'current' END AS source,
       species, count(*) AS observations, sum(count) AS fish
FROM fo GROUP BY ALL
""")

SIZE_FIELD_AGREEMENT = """
SELECT count(*) FILTER (WHERE FL IS NOT NULL AND MaxFL IS NOT NULL) AS both,
       count(*) FILTER (WHERE FL = MaxFL) AS equal,
       count(*) FILTER (WHERE FL IS NOT NULL AND MaxFL IS NULL) AS fl_only,
       count(*) FILTER (WHERE FL IS NULL AND MaxFL IS NOT NULL) AS max_only,
       count(*) FILTER (WHERE FL IS NULL AND MaxFL IS NULL) AS neither
FROM fish_counts_early
"""

_BINS = """
  b AS (SELECT min(fork_length) AS lo, max(fork_length) AS hi,
               (max(fork_length) - min(fork_length)) / 30 AS w FROM fo),
  fk AS (SELECT fo.*, b.lo, b.w, CASE WHEN b.w = 0 THEN 1
                ELSE CAST(floor((fork_length - b.lo) / b.w) AS INTEGER) + 1 END AS k
         FROM fo, b WHERE fork_length IS NOT NULL),
  fb AS (SELECT *, CASE WHEN w = 0 THEN 1
                        ELSE least(30, k + CASE WHEN fork_length >= lo + k * w THEN 1
                                                WHEN fork_length < lo + (k - 1) * w THEN -1
                                                ELSE 0 END) END AS bin FROM fk)
"""

FORK_LENGTH_HISTOGRAM = _with_published(f""", {_BINS}
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lower,
       b.lo + g.bin * b.w AS upper, COALESCE(c.rows, 0) AS rows
FROM b, (SELECT range AS bin FROM range(1, 31)) g
LEFT JOIN (SELECT bin, count(*) AS rows FROM fb GROUP BY bin) c ON c.bin = g.bin
WHERE b.lo IS NOT NULL
""")

FORK_LENGTH_BY_SPECIES_HISTOGRAM = _with_published(f""", {_BINS}
SELECT species, bin, count(*) AS rows, sum(count) AS fish FROM fb GROUP BY species, bin
""")

COMPARE_HABITAT_CODES = """
SELECT COALESCE(c.value, h.value) AS value, COALESCE(c.n, 0) AS current_rows,
       COALESCE(h.n, 0) AS historical_rows
FROM (SELECT HydrologyCode AS value, count(*) AS n FROM fish_counts GROUP BY 1) c
FULL JOIN (SELECT HUCunit AS value, count(*) AS n FROM fish_counts_early GROUP BY 1) h
  ON c.value IS NOT DISTINCT FROM h.value
"""

SURVEYS_IN_DATE_ORDER = _with_published("""
SELECT row_number() OVER (ORDER BY date, survey_id) AS position, survey_id, date FROM sc
""")

SORTED_UNIT_VALUES = _with_published("""
SELECT row_number() OVER (ORDER BY unit) AS position, unit
FROM (SELECT DISTINCT unit FROM fo WHERE unit IS NOT NULL) u
""")

SURVEY_SLICE = """
SELECT position, SurveyID, Date, SectionName
FROM (SELECT row_number() OVER (ORDER BY Date NULLS LAST, SurveyID, EnteredAt) AS position,
             SurveyID, Date, SectionName
      FROM (SELECT DISTINCT * FROM snorkel_surveys) d) o
WHERE position BETWEEN 5 AND 10
"""

SHARED_UNIT_VALUES = """
SELECT Unit AS unit FROM fish_counts WHERE Unit IS NOT NULL
INTERSECT
SELECT Unit FROM fish_counts_early WHERE Unit IS NOT NULL
"""

UNITS_ONLY_IN_CURRENT = """
SELECT Unit AS unit, count(*) AS rows FROM fish_counts
WHERE Unit IS NOT NULL
  AND Unit NOT IN (SELECT Unit FROM fish_counts_early WHERE Unit IS NOT NULL)
GROUP BY Unit
"""

COMPLETE_SITE_LOOKUP = f"""
SELECT unit, section_name, section_number, section_type, false AS added
FROM section_units WHERE unit IS NOT NULL
UNION ALL
SELECT DISTINCT u, NULL, NULL::INTEGER, 'random', true
FROM (SELECT {rule('unit_current', 'Unit')} AS u FROM fish_counts) f
WHERE u IS NOT NULL AND u NOT IN {_MULTI_UNIT}
  AND u NOT IN (SELECT unit FROM section_units WHERE unit IS NOT NULL)
"""

EXPLODE_UNITS_COVERED = f"""
WITH d AS (SELECT DISTINCT SurveyID, UnitsCovered FROM (SELECT DISTINCT * FROM snorkel_surveys) s),
  t AS (SELECT SurveyID, COALESCE({_tokens('UnitsCovered')}, []) AS toks FROM d)
SELECT SurveyID AS survey_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS ordinal,
       unnest(toks) AS unit
FROM t WHERE len(toks) > 0
UNION ALL
SELECT SurveyID, NULL, NULL FROM t WHERE len(toks) = 0
"""

UNIT_LEADING_NUMBER = """
SELECT raw, TRY_CAST(NULLIF(regexp_extract(raw, '^[0-9]+'), '') AS BIGINT) AS number
FROM (SELECT DISTINCT Unit AS raw FROM fish_counts WHERE Unit IS NOT NULL) u
"""

SURVEY_EFFORT_BY_SECTION_YEAR = f"""
SELECT CAST(year(date) AS INTEGER) AS year, section_name, max(section_number) AS section_number,
       count(DISTINCT survey_id) AS surveys, avg(flow) AS mean_flow, max(flow) AS max_flow
FROM (SELECT DISTINCT * FROM ({CLEAN_CURRENT_SURVEYS}) c) d
WHERE date IS NOT NULL GROUP BY ALL
"""

FISH_TOTALS_BY_SPECIES_YEAR = _with_published("""
SELECT CAST(year(date) AS INTEGER) AS year, species, sum(count) AS fish, count(*) AS observations,
       count(DISTINCT survey_id) AS surveys
FROM fo GROUP BY ALL
""")

CLIPPED_SHARE_BY_YEAR = _with_published("""
SELECT year, species, clipped_fish, unclipped_fish, unknown_fish,
       CASE WHEN clipped_fish + unclipped_fish > 0
            THEN clipped_fish / (clipped_fish + unclipped_fish) END AS clipped_share
FROM (SELECT CAST(year(date) AS INTEGER) AS year, species,
             COALESCE(sum(count) FILTER (WHERE clipped), 0) AS clipped_fish,
             COALESCE(sum(count) FILTER (WHERE NOT clipped), 0) AS unclipped_fish,
             COALESCE(sum(count) FILTER (WHERE clipped IS NULL), 0) AS unknown_fish
      FROM fo WHERE species IN ('chinook salmon', 'o. mykiss') GROUP BY ALL) a
""")

FISH_DENSITY_BY_UNIT = _with_published("""
, area AS (SELECT CAST(unit AS VARCHAR) AS unit, sum(area_sq_m) AS area_sq_m
           FROM unit_centroids GROUP BY 1)
SELECT year, f.unit, fish, surveys, area.area_sq_m,
       fish / (surveys * area.area_sq_m) AS density
FROM (SELECT CAST(year(date) AS INTEGER) AS year, unit, sum(count) AS fish,
             count(DISTINCT survey_id) AS surveys
      FROM fo WHERE unit IS NOT NULL GROUP BY ALL) f
LEFT JOIN area ON area.unit = f.unit
""")

PRESENCE_FLAGS = """
SELECT DISTINCT SurveyID AS survey_id, Date AS date, Flow IS NOT NULL AS has_flow,
       WeatherCode IS NOT NULL AS has_weather, Turbidity IS NOT NULL AS has_turbidity,
       Temperature IS NOT NULL AS has_temperature, Visibility IS NOT NULL AS has_visibility,
       UnitsCovered IS NOT NULL AS has_units
FROM snorkel_surveys
"""

RULE_CONFLICTS = """
WITH cand AS (
  SELECT b.ruleset, b.priority, b.pattern,
         CASE WHEN a.kind = 'exact' THEN 'repeat' ELSE 'regex_shadow' END AS reason,
         a.priority AS by_priority
  FROM recode_rules a JOIN recode_rules b
    ON a.ruleset = b.ruleset AND a.priority < b.priority
   AND ((a.kind = 'exact' AND b.pattern = a.pattern)
        OR (a.kind = 'regex' AND b.kind = 'exact' AND regexp_matches(b.pattern, a.pattern))))
SELECT ruleset, priority, pattern, arg_min(reason, by_priority) AS reason,
       CAST(min(by_priority) AS INTEGER) AS shadowed_by
FROM cand GROUP BY ruleset, priority, pattern
"""

LATE_ENTERED_SURVEYS = """
SELECT CAST(year(Date) AS INTEGER) AS year, count(*) AS surveys,
       count(*) FILTER (WHERE date_diff('day', Date, CAST(EnteredAt AS DATE)) > 365) AS late,
       CAST(max(date_diff('day', Date, CAST(EnteredAt AS DATE))) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT * FROM snorkel_surveys) d WHERE Date IS NOT NULL GROUP BY 1
"""

ERA_MERGED_HABITAT = """
WITH cs AS (SELECT SurveyID, min(Date) AS d FROM snorkel_surveys GROUP BY SurveyID),
  es AS (SELECT SurveyID, min(Date) AS d FROM snorkel_surveys_early GROUP BY SurveyID)
SELECT 'current' AS source, f.ObsID AS observation_id, cs.d AS date,
       CASE WHEN year(cs.d) > 2005 THEN f.HydrologyCode END AS habitat
FROM fish_counts f LEFT JOIN cs ON cs.SurveyID = f.SID
UNION ALL
SELECT 'historical', f.ObsID, es.d, CASE WHEN year(es.d) <= 2005 THEN f.HUCunit END
FROM fish_counts_early f LEFT JOIN es ON es.SurveyID = f.SurveyID
"""

LOOKUP_KEY_AUDIT = """
WITH k AS (
  SELECT 'species_codes' AS table_name, 'SpeciesCode' AS key_columns,
         {'a': SpeciesCode} AS key, SpeciesCode IS NULL AS has_null FROM species_codes
  UNION ALL SELECT 'species_taxa', 'OrganismCode', {'a': OrganismCode}, OrganismCode IS NULL
  FROM species_taxa
  UNION ALL SELECT 'weather_codes', 'WeatherCode', {'a': WeatherCode}, WeatherCode IS NULL
  FROM weather_codes
  UNION ALL SELECT 'section_units', 'unit', {'a': unit}, unit IS NULL FROM section_units
  UNION ALL SELECT 'unit_centroids', 'unit,unit_sub_level',
         {'a': CAST(unit AS VARCHAR) || chr(1) || unit_sub_level},
         unit IS NULL OR unit_sub_level IS NULL FROM unit_centroids
  UNION ALL SELECT 'river_mile_units', 'SnorkelSections', {'a': SnorkelSections},
         SnorkelSections IS NULL FROM river_mile_units),
  g AS (SELECT table_name, key, count(*) AS n FROM k WHERE NOT has_null GROUP BY ALL)
SELECT k.table_name, k.key_columns, count(*) AS rows, count(*) FILTER (WHERE has_null)
         AS null_keys,
       (SELECT count(*) FROM g WHERE g.table_name = k.table_name AND n > 1) AS repeated_keys,
       COALESCE((SELECT sum(n) FROM g WHERE g.table_name = k.table_name AND n > 1), 0)
         AS rows_in_repeats
FROM k GROUP BY k.table_name, k.key_columns
"""

SHARED_SURVEY_IDS = _with_published("""
SELECT (SELECT count(DISTINCT SurveyID) FROM snorkel_surveys) AS current_ids,
       (SELECT count(DISTINCT SurveyID) FROM snorkel_surveys_early) AS historical_ids,
       (SELECT count(*) FROM (SELECT SurveyID FROM snorkel_surveys
                              INTERSECT SELECT SurveyID FROM snorkel_surveys_early) i)
         AS shared_ids,
       (SELECT count(DISTINCT survey_id) FROM sc) AS published_ids
""")

OBSERVATIONS_PER_SURVEY = _with_published("""
SELECT sc.survey_id, sc.date, count(fo.survey_id) AS observations,
       COALESCE(sum(fo.count), 0) AS fish, count(DISTINCT fo.species) AS species
FROM (SELECT DISTINCT survey_id, date FROM sc) sc
LEFT JOIN fo ON fo.survey_id = sc.survey_id AND fo.date = sc.date
GROUP BY sc.survey_id, sc.date
""")

SURVEY_TYPE_FILL_AUDIT = f"""
WITH {_SURVEY_UNION},
  f AS (SELECT DISTINCT survey_id, date, survey_type AS st0, section_type AS se0,
               COALESCE(survey_type, CASE WHEN year(date) >= 2001 THEN 'unit' END) AS st1,
               COALESCE(section_type, CASE WHEN year(date) >= 2015 THEN 'random' END) AS se1,
               flow, weather, turbidity, temperature, visibility
        FROM pre)
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS surveys,
       count(*) FILTER (WHERE st0 IS NULL AND st1 IS NOT NULL) AS survey_type_filled,
       count(*) FILTER (WHERE st1 IS NULL) AS survey_type_null,
       count(*) FILTER (WHERE se0 IS NULL AND se1 IS NOT NULL) AS section_type_filled,
       count(*) FILTER (WHERE se1 IS NULL) AS section_type_null
FROM f GROUP BY 1
"""

ACTIVE_DAYS_PER_YEAR = _with_published("""
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS survey_days,
       count(*) AS surveys
FROM sc WHERE section_type = 'permanent' GROUP BY 1
""")

SURVEYS_WITH_UNITS = f"""
WITH s AS (SELECT DISTINCT SurveyID, 'current' AS source, Date, UnitsCovered AS l
           FROM (SELECT DISTINCT * FROM snorkel_surveys) a
           UNION ALL
           SELECT SurveyID, 'historical', Date, Units
           FROM (SELECT DISTINCT * FROM snorkel_surveys_early) b),
  t AS (SELECT SurveyID, source, Date, COALESCE({_tokens('l')}, []) AS toks FROM s)
SELECT SurveyID AS survey_id, source, Date AS date, unnest(toks) AS unit FROM t
WHERE len(toks) > 0
UNION ALL
SELECT SurveyID, source, Date, NULL FROM t WHERE len(toks) = 0
"""

UNIT_VISIT_COUNTS = f"""
WITH s AS ({SURVEYS_WITH_UNITS})
SELECT upper(unit) AS unit, count(DISTINCT (source, survey_id)) AS surveys,
       count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date
FROM s WHERE unit IS NOT NULL GROUP BY 1
"""

MULTI_SECTION_SURVEYS = f"""
WITH t AS (SELECT SurveyID, unnest({_tokens('Units')}) AS tok FROM snorkel_surveys_early),
  s AS (SELECT DISTINCT t.SurveyID, u.section_name FROM t JOIN section_units u ON u.unit = t.tok)
SELECT SurveyID AS survey_id, count(*) AS n_sections,
       array_to_string(list_sort(list(section_name)), '|') AS sections
FROM s GROUP BY SurveyID HAVING count(*) > 1
"""

TAXONOMIC_COVERAGE = _with_published("""
, tx AS (SELECT lower(CommonName) AS n, min(NULLIF(Family, '')) AS family,
                min(NULLIF(Genus, '')) AS genus, min(NULLIF(Species, '')) AS species_epithet
         FROM species_taxa GROUP BY 1)
SELECT s.species, tx.family, tx.genus, tx.species_epithet, s.observations, s.fish
FROM (SELECT species, count(*) AS observations, sum(count) AS fish FROM fo
      WHERE species IS NOT NULL GROUP BY species) s
LEFT JOIN tx ON tx.n = s.species
""")

RUN_COMPOSITION_BY_YEAR = f"""
WITH cd AS (SELECT SurveyID, min(Date) AS Date FROM snorkel_surveys WHERE Date IS NOT NULL
            GROUP BY SurveyID),
  ed AS (SELECT SurveyID, min(Date) AS Date FROM snorkel_surveys_early WHERE Date IS NOT NULL
         GROUP BY SurveyID),
  r AS (SELECT 'current' AS source, c.run, c.count, cd.Date
        FROM ({CLEAN_CURRENT_OBSERVATIONS}) c JOIN cd ON cd.SurveyID = c.survey_id
        WHERE c.species = 'chinook salmon'
        UNION ALL
        SELECT 'historical', e.run, e.count, ed.Date
        FROM ({CLEAN_EARLY_OBSERVATIONS}) e JOIN ed ON ed.SurveyID = e.survey_id
        WHERE e.species = 'chinook salmon')
SELECT source, CAST(year(Date) AS INTEGER) AS year, run, COALESCE(sum(count), 0) AS fish,
       count(*) AS observations
FROM r GROUP BY ALL
"""

DENORMALIZED_OBSERVATIONS = _with_published("""
, lr AS (SELECT unit, arg_min(struct_pack(rm := river_mile, ct := channel_type), area_sq_m)
                  FILTER (WHERE river_mile IS NOT NULL) AS best,
                avg(latitude) AS latitude, avg(longitude) AS longitude
         FROM ll GROUP BY unit),
  ob AS (SELECT fo.*, CASE WHEN regexp_full_match(unit, '[0-9]+[A-Za-z]')
                           THEN unit[1:length(unit) - 1] ELSE unit END AS unit_base
         FROM fo)
SELECT ob.observation_id, ob.survey_id, ob.date, ob.unit, ob.unit_base, ob.count, ob.species,
       lr.best.rm AS river_mile, lr.best.ct AS channel_type, lr.latitude, lr.longitude
FROM ob LEFT JOIN lr ON lr.unit = ob.unit_base
""")

MISSING_ENRICHMENT = _with_published("""
, fr AS (SELECT row_number() OVER () AS rid, * FROM fo),
  m AS (SELECT fo.rid, fo.observation_id, fo.survey_id, fo.date, fo.unit,
               bool_or(ll.river_mile IS NOT NULL AND ll.latitude IS NOT NULL) AS ok
        FROM fr fo LEFT JOIN ll
          ON ll.unit = fo.unit
          OR (regexp_full_match(ll.unit, '[0-9]+')
              AND regexp_full_match(fo.unit, '[0-9]+[A-Za-z]')
              AND ll.unit = fo.unit[1:length(fo.unit) - 1])
        GROUP BY ALL),
  bad AS (SELECT * FROM m WHERE ok IS NOT TRUE)
SELECT date, count(*) AS n_observations,
       min(observation_id) AS example_observation_id,
       arg_min({'u': unit}, (observation_id, survey_id)).u AS example_unit
FROM bad GROUP BY date
""")


DISTINCT_FIELD_VALUES = """
SELECT column_name, value, count(*) AS rows
FROM (SELECT unnest([
        {'c': 'Unit', 'v': Unit}, {'c': 'Species', 'v': Species},
        {'c': 'Count', 'v': CAST(Count AS VARCHAR)}, {'c': 'EstSize', 'v': CAST(EstSize AS VARCHAR)},
        {'c': 'SizeClass', 'v': SizeClass}, {'c': 'Substrate', 'v': Substrate},
        {'c': 'ICover', 'v': ICover}, {'c': 'OCover', 'v': CAST(OCover AS VARCHAR)},
        {'c': 'HydrologyCode', 'v': HydrologyCode},
        {'c': 'WaterDepthM', 'v': CAST(WaterDepthM AS VARCHAR)},
        {'c': 'LWD', 'v': CAST(LWD AS VARCHAR)}, {'c': 'Observer', 'v': Observer}]) AS kv
      FROM fish_counts) s, LATERAL (SELECT kv.c AS column_name, kv.v AS value) t
GROUP BY ALL
"""


def _summary(table: str, column: str, expr: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS n, "
            f"count(*) - count(x) AS nulls, min(x) AS min, quantile_cont(x, 0.25) AS q1, "
            f"quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, avg(x) AS mean, "
            f"max(x) AS max FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM {table}) s")


NUMERIC_PROFILE = " UNION ALL ".join(
    [_summary("snorkel_surveys", "Date", "Date - DATE '1970-01-01'")]
    + [_summary("snorkel_surveys", c, c) for c in
       ["Flow", "Turbidity", "Temperature", "Visibility"]]
    + [_summary("fish_counts", c, c) for c in
       ["Count", "EstSize", "OCover", "WaterDepthM", "LWD"]])

_COVERAGE = ["EstSize", "Substrate", "ICover", "OCover", "HydrologyCode", "WaterDepthM", "LWD"]

FIELD_COVERAGE_BY_YEAR = """
WITH d AS (SELECT SurveyID, min(Date) AS Date FROM snorkel_surveys WHERE Date IS NOT NULL
           GROUP BY SurveyID),
  o AS (SELECT f.*, CAST(year(d.Date) AS INTEGER) AS year FROM fish_counts f
        JOIN d ON d.SurveyID = f.SID)
""" + " UNION ALL ".join(
    f"SELECT year, '{c}' AS field, count(*) AS rows, count({c}) AS recorded, "
    f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value "
    f"FROM o GROUP BY year" for c in _COVERAGE)


def _domains(table: str, cols: dict[str, bool]) -> str:
    """Per-column null count, distinct count and, for numeric and date columns, bounds."""
    parts = []
    for c, bounded in cols.items():
        lo = f"CAST(min({c}) AS VARCHAR)" if bounded else "NULL"
        hi = f"CAST(max({c}) AS VARCHAR)" if bounded else "NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                     f"{lo} AS min_value, {hi} AS max_value FROM {table}")
    return " UNION ALL ".join(parts)


ATTRIBUTE_DOMAINS = _with_published(" UNION ALL ".join([
    _domains("sc", {"survey_id": False, "date": True, "survey_type": False,
                    "section_type": False, "flow": True, "weather": False, "turbidity": True,
                    "temperature": True, "visibility": True}),
    _domains("fo", {"observation_id": True, "survey_id": False, "date": True, "unit": False,
                    "count": True, "species": False, "fork_length": True, "size_class": False,
                    "clipped": False, "substrate": True, "instream_cover": False,
                    "overhead_cover": True, "channel_geomorphic_unit": False, "depth": True,
                    "velocity": True}),
    _domains("ll", {"unit": False, "unit_sub_level": False, "channel_type": False,
                    "river_mile": True, "area_sq_m": True, "latitude": True,
                    "longitude": True})])
    .replace("'sc' AS table_name", "'survey_characteristics' AS table_name")
    .replace("'fo' AS table_name", "'fish_observations' AS table_name")
    .replace("'ll' AS table_name", "'locations_lookup' AS table_name"))

VALIDATE_SOURCES = """
WITH checks AS (
  SELECT 'snorkel_surveys' AS table_name, 'survey_null_date' AS "check",
         count(*) FILTER (WHERE Date IS NULL) AS bad_rows FROM snorkel_surveys
  UNION ALL SELECT 'snorkel_surveys_early', 'survey_null_date',
         count(*) FILTER (WHERE Date IS NULL) FROM snorkel_surveys_early
  UNION ALL SELECT 'snorkel_surveys', 'survey_repeated_id', COALESCE(sum(n), 0)
  FROM (SELECT count(*) AS n FROM snorkel_surveys GROUP BY SurveyID HAVING count(*) > 1) a
  UNION ALL SELECT 'snorkel_surveys_early', 'survey_repeated_id', COALESCE(sum(n), 0)
  FROM (SELECT count(*) AS n FROM snorkel_surveys_early GROUP BY SurveyID
        HAVING count(*) > 1) b
  UNION ALL SELECT 'fish_counts', 'observation_orphan', count(*) FROM fish_counts
  WHERE SID NOT IN (SELECT SurveyID FROM snorkel_surveys WHERE SurveyID IS NOT NULL)
  UNION ALL SELECT 'fish_counts_early', 'observation_orphan', count(*) FROM fish_counts_early
  WHERE SurveyID NOT IN (SELECT SurveyID FROM snorkel_surveys_early WHERE SurveyID IS NOT NULL)
  UNION ALL SELECT 'fish_counts', 'observation_null_unit', count(*) FROM fish_counts
  WHERE Unit IS NULL OR regexp_full_match(Unit, '\\s*')
  UNION ALL SELECT 'fish_counts_early', 'observation_null_unit', count(*) FROM fish_counts_early
  WHERE Unit IS NULL OR regexp_full_match(Unit, '\\s*')
  UNION ALL SELECT 'fish_counts', 'observation_repeated_id', COALESCE(sum(n), 0)
  FROM (SELECT count(*) AS n FROM fish_counts GROUP BY ObsID HAVING count(*) > 1) c
  UNION ALL SELECT 'fish_counts_early', 'observation_repeated_id', COALESCE(sum(n), 0)
  FROM (SELECT count(*) AS n FROM fish_counts_early GROUP BY ObsID HAVING count(*) > 1) d)
SELECT table_name, "check", CAST(bad_rows AS BIGINT) AS bad_rows FROM checks
"""

PUBLISH_RELEASE = _with_published("""
SELECT 'survey_characteristics' AS table_name, count(*) AS row_count, 9 AS column_count,
       'survey_id,date,survey_type,section_type,flow,weather,turbidity,temperature,visibility'
         AS columns FROM sc
UNION ALL
SELECT 'fish_observations', count(*), 15,
       'observation_id,survey_id,date,unit,count,species,fork_length,size_class,clipped,'
       || 'substrate,instream_cover,overhead_cover,channel_geomorphic_unit,depth,velocity'
FROM fo
UNION ALL
SELECT 'locations_lookup', count(*), 7,
       'unit,unit_sub_level,channel_type,river_mile,area_sq_m,latitude,longitude' FROM ll
""")

_EARLY_ALL_UNITS = CLEAN_EARLY_OBSERVATIONS.replace("WHERE unit IS NOT NULL", "")

RAW_TO_PUBLISHED_COUNTS = f"""
WITH {_OBSERVATION_UNION},
  early_all AS ({_EARLY_ALL_UNITS}),
  known AS (SELECT op.* FROM op WHERE survey_id IN (SELECT survey_id FROM sc)),
  grp AS (SELECT CASE WHEN survey_id LIKE '%\\_historical' ESCAPE '\\' THEN 'historical'
                      ELSE 'current' END AS source, count(*) AS n
          FROM known GROUP BY observation_id, survey_id, unit, count, species, fork_length,
               size_class, clipped, substrate, instream_cover, overhead_cover,
               channel_geomorphic_unit, depth, velocity),
  tallies AS (
    SELECT 'historical' AS source, 'null_unit' AS outcome,
           (SELECT count(*) FROM early_all WHERE unit IS NULL) AS rows
    UNION ALL SELECT 'current', 'null_unit', 0
    UNION ALL SELECT CASE WHEN survey_id LIKE '%\\_historical' ESCAPE '\\' THEN 'historical'
                          ELSE 'current' END, 'multi_unit', count(*)
    FROM ou WHERE unit IN {_MULTI_UNIT} GROUP BY 1
    UNION ALL SELECT CASE WHEN survey_id LIKE '%\\_historical' ESCAPE '\\' THEN 'historical'
                          ELSE 'current' END, 'no_survey', count(*)
    FROM op WHERE survey_id NOT IN (SELECT survey_id FROM sc) GROUP BY 1
    UNION ALL SELECT source, 'published', count(*) FROM grp GROUP BY 1
    UNION ALL SELECT source, 'duplicate', sum(n) - count(*) FROM grp GROUP BY 1),
  grid AS (SELECT s.source, o.outcome FROM (VALUES ('current'), ('historical')) s(source),
           (VALUES ('null_unit'), ('multi_unit'), ('no_survey'), ('duplicate'), ('published'))
             o(outcome))
SELECT grid.source, grid.outcome, CAST(COALESCE(sum(t.rows), 0) AS BIGINT) AS rows
FROM grid LEFT JOIN tallies t USING (source, outcome) GROUP BY ALL
"""

RECONCILE_UNIT_SECTIONS = f"""
WITH s AS (SELECT DISTINCT survey_id, section_name FROM ({CLEAN_CURRENT_SURVEYS}) c
           WHERE section_name IS NOT NULL),
  u AS (SELECT DISTINCT unit, section_name FROM section_units WHERE unit IS NOT NULL),
  f AS (SELECT SID, {rule('unit_current', 'Unit')} AS unit FROM fish_counts)
SELECT f.unit, u.section_name AS lookup_section, s.section_name AS survey_section,
       count(*) AS observations, count(DISTINCT f.SID) AS surveys
FROM f JOIN s ON s.survey_id = f.SID JOIN u ON u.unit = f.unit
WHERE u.section_name IS DISTINCT FROM s.section_name
GROUP BY ALL
"""

SITE_RIVER_MILES = f"""
SELECT s.unit, s.section_name, s.section_number, s.section_type, m.RiverMile AS river_mile,
       m.Channel AS channel_type
FROM ({COMPLETE_SITE_LOOKUP}) s LEFT JOIN river_mile_units m ON m.SnorkelSections = s.unit
"""

ABUNDANCE_BY_RIVER_MILE = f"""
WITH o AS (SELECT *, year(date) AS year FROM ({DENORMALIZED_OBSERVATIONS}) d),
  m AS (SELECT year, river_mile, count(DISTINCT survey_id) AS surveys FROM o GROUP BY ALL),
  t AS (SELECT m.year, m.river_mile, k.species, m.surveys,
               CAST((SELECT COALESCE(sum(o.count), 0) FROM o WHERE o.year = m.year
                     AND o.river_mile IS NOT DISTINCT FROM m.river_mile
                     AND o.species = k.species) AS BIGINT) AS fish
        FROM m CROSS JOIN (VALUES ('chinook salmon'), ('o. mykiss')) k(species))
SELECT CAST(year AS INTEGER), river_mile, species, surveys, fish, fish / surveys,
       fish / NULLIF(sum(fish) OVER (PARTITION BY year, species), 0)
FROM t
"""

UNIT_DETECTIONS = _with_published(f""",
  listing AS (SELECT CAST(survey_id AS VARCHAR) || '_' || source AS survey_id,
                upper(CASE source WHEN 'historical' THEN {rule('unit_early', 'unit')}
                      ELSE {rule('unit_current', 'unit')} END) AS unit
              FROM ({SURVEYS_WITH_UNITS}) l),
  seen AS (SELECT survey_id, upper(CASE WHEN survey_id LIKE '%historical'
                THEN {rule('unit_early', 'unit')} ELSE {rule('unit_current', 'unit')} END) AS unit,
              species, count FROM fo),
  pair AS (SELECT survey_id, unit FROM listing UNION SELECT survey_id, unit FROM seen),
  day AS (SELECT survey_id, min(date) AS date FROM ({SURVEY_CHARACTERISTICS}) c GROUP BY ALL)
SELECT p.survey_id, p.unit, day.date,
       (p.survey_id, p.unit) IN (SELECT (survey_id, unit) FROM listing WHERE unit IS NOT NULL),
       count(s.survey_id) > 0,
       CAST(COALESCE(sum(s.count) FILTER (s.species = 'chinook salmon'), 0) AS BIGINT),
       CAST(COALESCE(sum(s.count) FILTER (s.species = 'o. mykiss'), 0) AS BIGINT)
FROM pair p JOIN day USING (survey_id)
LEFT JOIN seen s ON s.survey_id = p.survey_id AND s.unit = p.unit
WHERE p.unit IS NOT NULL GROUP BY ALL
""")

_CATEGORIES = " UNION ALL ".join(
    f"SELECT '{c}' AS field, CAST({c} AS VARCHAR) AS value, date FROM fo"
    for c in ("channel_geomorphic_unit", "instream_cover", "overhead_cover", "substrate"))

CATEGORY_COVERAGE_BY_YEAR = _with_published(f""",
  v AS ({_CATEGORIES}),
  y AS (SELECT DISTINCT year(date) AS year FROM fo)
SELECT k.field, k.value, CAST(y.year AS INTEGER) AS year, count(v.date) AS observations,
       count(DISTINCT v.date) AS days
FROM (SELECT DISTINCT field, value FROM v) k CROSS JOIN y
LEFT JOIN v ON v.field = k.field AND v.value IS NOT DISTINCT FROM k.value AND year(v.date) = y.year
GROUP BY ALL
""")

WOODY_DEBRIS_BY_SECTION_DAY = f"""
SELECT s.Date AS date, u.section_name, f.LWD AS lwd, count(DISTINCT f.ObsID) AS observations
FROM (SELECT *, {rule('unit_current', 'Unit')} AS u FROM fish_counts) f
JOIN snorkel_surveys s ON s.SurveyID = f.SID AND s.Date IS NOT NULL
JOIN section_units u ON u.unit = f.u
WHERE f.LWD IS NOT NULL GROUP BY ALL
"""

SECTION_NAME_VOCABULARY = f"""
WITH n AS (
  SELECT lower(section_name) AS name, survey_id AS c, NULL AS h FROM ({CLEAN_CURRENT_SURVEYS}) a
  UNION ALL
  SELECT lower(section_name), NULL, survey_id FROM ({CLEAN_EARLY_SURVEYS}) b)
SELECT name, count(DISTINCT c) AS current_surveys, count(DISTINCT h) AS historical_surveys,
       CASE WHEN count(c) > 0 AND count(h) > 0 THEN 'both' WHEN count(c) > 0 THEN 'current'
            ELSE 'historical' END AS found_in,
       name IN (SELECT lower(section_name) FROM section_units WHERE section_name IS NOT NULL)
         AS in_lookup
FROM n WHERE name IS NOT NULL GROUP BY name
"""

_PREVIOUS_OBSERVATIONS = (
    FISH_OBSERVATIONS
    .replace("FROM snorkel_surveys)", "FROM snorkel_surveys WHERE EnteredAt < TIMESTAMP '2023-01-01')")
    .replace(f"FROM ou WHERE unit IS NULL OR unit NOT IN {_MULTI_UNIT}", "FROM ou")
    .replace("COALESCE(count, 0) AS count", "count")
    .replace(patch("observation_species_patch", "CAST(observation_id AS VARCHAR)", "species"), "species"))

_CHANGED = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in (
    "date", "unit", "count", "species", "fork_length", "size_class", "clipped", "substrate", "instream_cover",
    "overhead_cover", "channel_geomorphic_unit", "depth", "velocity"))

RELEASE_CHANGES = f"""
SELECT * FROM (
  SELECT COALESCE(n.observation_id, p.observation_id) AS observation_id,
         COALESCE(n.survey_id, p.survey_id) AS survey_id,
         CASE WHEN p.survey_id IS NULL THEN 'added' WHEN n.survey_id IS NULL THEN 'removed'
              ELSE 'changed' END AS change,
         CASE WHEN p.survey_id IS NOT NULL AND n.survey_id IS NOT NULL
              THEN concat_ws(',', {_CHANGED}) END AS changed_columns
  FROM ({FISH_OBSERVATIONS}) n FULL JOIN ({_PREVIOUS_OBSERVATIONS}) p
    ON n.observation_id = p.observation_id AND n.survey_id = p.survey_id) x
WHERE changed_columns IS NULL OR changed_columns <> ''
"""

HABITAT_USE = f"""
WITH fo AS ({FISH_OBSERVATIONS}),
  covers AS (SELECT DISTINCT CAST(observation_id AS BIGINT) AS observation_id, merged_set
             FROM ({WOODY_DEBRIS_COVER}) w),
  packed AS (
    SELECT fo.species, fo.count, 'instream_cover' AS attribute, 'ABCDEF' AS codes,
           upper(CASE WHEN fo.survey_id LIKE '%_current' THEN covers.merged_set ELSE fo.instream_cover END) AS held
    FROM fo LEFT JOIN covers ON covers.observation_id = fo.observation_id
    UNION ALL
    SELECT species, count, 'substrate', '0123456789', CAST(substrate AS VARCHAR) FROM fo),
  sets AS (
    SELECT species, attribute, count,
           list_filter(string_split(codes, ''), lambda c: contains(held, c)) AS found
    FROM packed WHERE species IS NOT NULL AND held IS NOT NULL),
  totals AS (SELECT species, attribute, sum(count) AS fish FROM sets WHERE len(found) > 0 GROUP BY ALL)
SELECT s.species, s.attribute, s.code, count(*) AS observations, CAST(sum(s.count) AS BIGINT) AS fish,
       sum(s.count) / nullif(any_value(t.fish), 0) AS share
FROM (SELECT species, attribute, count, unnest(found) AS code FROM sets) s
JOIN totals t ON t.species = s.species AND t.attribute = s.attribute
GROUP BY s.species, s.attribute, s.code
"""

LOCATE_UNITS_IN_SECTIONS = f"""
WITH {_VERTICES},
  edges AS (
    SELECT polygon_id, name, lon AS x0, lat AS y0, lead(lon) OVER w AS x1, lead(lat) OVER w AS y1
    FROM v WINDOW w AS (PARTITION BY polygon_id ORDER BY position)),
  units AS (SELECT row_number() OVER () AS k, * FROM unit_centroids),
  around AS (
    SELECT u.k, e.polygon_id, e.name FROM units u JOIN edges e
      ON (e.y0 > u.latitude) <> (e.y1 > u.latitude)
     AND u.longitude < e.x0 + (e.x1 - e.x0) * (u.latitude - e.y0) / (e.y1 - e.y0)
    GROUP BY ALL HAVING count(*) % 2 = 1)
SELECT u.unit, u.unit_sub_level, u.area_sq_m, u.latitude, u.longitude, a.name AS section_name,
       CASE WHEN a.name IS NOT NULL THEN EXISTS (
         SELECT 1 FROM section_units s WHERE s.unit = CAST(u.unit AS VARCHAR) AND s.section_name = a.name)
       END AS in_lookup
FROM units u LEFT JOIN (SELECT DISTINCT k, name FROM around) a ON a.k = u.k
"""


def _days(table: str, columns: list[tuple[str, bool]]) -> str:
    """Per column of a published table and survey day: its rows and whether any has a value."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, date, count(*) AS rows, "
        f"bool_or(COALESCE({f'regexp_matches({c}, chr(92) || chr(83))' if text else f'{c} IS NOT NULL'}, false)) "
        f"AS recorded FROM {table} GROUP BY date" for c, text in columns)


RECORDING_GAPS = f"""
WITH survey_characteristics AS MATERIALIZED ({SURVEY_CHARACTERISTICS}),
  fish_observations AS MATERIALIZED ({FISH_OBSERVATIONS}),
  days AS ({_days('survey_characteristics', [
      ('survey_type', True), ('section_type', True), ('flow', False), ('weather', True), ('turbidity', False),
      ('temperature', False), ('visibility', False)])}
    UNION ALL {_days('fish_observations', [
      ('unit', True), ('count', False), ('species', True), ('fork_length', False), ('size_class', True),
      ('clipped', False), ('substrate', False), ('instream_cover', True), ('overhead_cover', False),
      ('channel_geomorphic_unit', True), ('depth', False), ('velocity', False)])})
SELECT d.table_name, d.column_name, min(d.date) AS first_day, max(d.date) AS last_day,
       count(*) AS survey_days, CAST(sum(d.rows) AS BIGINT) AS rows, d.resumed
FROM (SELECT *, (SELECT min(r.date) FROM days r WHERE r.table_name = days.table_name
                 AND r.column_name = days.column_name AND r.recorded AND r.date > days.date) AS resumed
      FROM days) d
WHERE NOT d.recorded
GROUP BY d.table_name, d.column_name, d.resumed
"""

ESTIMATE_SITE_COORDINATES = f"""
WITH sites AS (
    SELECT unit, section_name, river_mile,
           CASE WHEN regexp_full_match(unit, '[0-9]+[A-Za-z]') THEN unit[1:length(unit) - 1] ELSE unit END AS base
    FROM ({SITE_RIVER_MILES}) s),
  own AS (SELECT CAST(unit AS VARCHAR) AS base, avg(latitude) AS lat, avg(longitude) AS lon
          FROM unit_centroids GROUP BY 1),
  points AS (SELECT river_mile AS mile, avg(latitude) AS lat, avg(longitude) AS lon
             FROM ({LOCATIONS_LOOKUP}) l WHERE river_mile IS NOT NULL GROUP BY 1),
  sides AS (
    SELECT m.river_mile AS mile,
           (SELECT max(mile) FROM points WHERE mile <= m.river_mile) AS low,
           (SELECT min(mile) FROM points WHERE mile >= m.river_mile) AS high
    FROM (SELECT DISTINCT river_mile FROM sites WHERE river_mile IS NOT NULL) m),
  estimates AS (
    SELECT s.mile,
           CASE WHEN low < high THEN a.lat + (b.lat - a.lat) * (s.mile - low) / (high - low)
                ELSE COALESCE(a.lat, b.lat) END AS lat,
           CASE WHEN low < high THEN a.lon + (b.lon - a.lon) * (s.mile - low) / (high - low)
                ELSE COALESCE(a.lon, b.lon) END AS lon
    FROM sides s LEFT JOIN points a ON a.mile = s.low LEFT JOIN points b ON b.mile = s.high)
SELECT s.unit, s.section_name, s.river_mile, COALESCE(o.lat, e.lat) AS latitude,
       COALESCE(o.lon, e.lon) AS longitude,
       CASE WHEN o.lat IS NOT NULL THEN false WHEN e.lat IS NOT NULL THEN true END AS estimated
FROM sites s LEFT JOIN own o ON o.base = s.base LEFT JOIN estimates e ON e.mile = s.river_mile
"""

_FOLDED = lambda x: f"lower({norm(x)})"
_WORDS = lambda x: f"list_filter(string_split({x}, ' '), lambda w: w <> '')"
_WITHOUT_A_WORD = lambda x: (f"list_transform(range(1, len({x}) + 1), lambda k: "
                             f"array_to_string(list_concat({x}[1:k - 1], {x}[k + 1:]), ' '))")

SPELLING_PROPOSALS = f"""
WITH entries AS (
    SELECT 'section' AS field, {_FOLDED('section_name')} AS value, 'c' || survey_id AS survey
    FROM ({CLEAN_CURRENT_SURVEYS}) c
    UNION ALL SELECT 'section', {_FOLDED('section_name')}, 'h' || survey_id FROM ({CLEAN_EARLY_SURVEYS}) h
    UNION ALL SELECT 'weather', WeatherCode, 'c' || SurveyID FROM snorkel_surveys
    WHERE NOT EXISTS (FROM recode_rules r WHERE r.ruleset = 'weather_current' AND (
        (r.kind = 'exact' AND r.pattern = WeatherCode) OR (r.kind = 'regex' AND regexp_matches(WeatherCode, r.pattern))))),
  unresolved AS (
    SELECT field, value, count(DISTINCT survey) AS surveys, {_FOLDED('value')} AS folded FROM entries
    WHERE regexp_matches(value, '\\S')
      AND (field = 'weather' OR value NOT IN (SELECT {_FOLDED('section_name')} FROM section_units))
    GROUP BY field, value),
  names AS (
    SELECT 'section' AS field, section_name AS known FROM section_units
    UNION SELECT 'section', pattern FROM recode_rules WHERE ruleset = 'section_current' AND kind = 'exact'
      AND target IN (SELECT section_name FROM section_units)
    UNION SELECT 'weather', pattern FROM recode_rules WHERE ruleset = 'weather_current' AND kind = 'exact'),
  worded AS (
    SELECT u.field, u.value, u.folded, n.known, {_WORDS('u.folded')} AS a, {_WORDS(_FOLDED('n.known'))} AS b
    FROM unresolved u JOIN names n USING (field) WHERE u.folded <> ''),
  measured AS (
    SELECT *, CASE WHEN len(a) = len(b)
                   THEN COALESCE(list_sum(list_transform(a, lambda w, i: levenshtein(w, b[i]))), 0)
                   WHEN list_contains({_WITHOUT_A_WORD('a')}, array_to_string(b, ' '))
                     OR list_contains({_WITHOUT_A_WORD('b')}, array_to_string(a, ' ')) THEN 2 END AS distance
    FROM worded),
  nearest AS (
    SELECT field, value, known, distance FROM measured WHERE distance <= 2 AND 2 * distance < length(folded)
    QUALIFY distance = min(distance) OVER (PARTITION BY field, value))
SELECT u.field, u.value, u.surveys, n.known AS known_spelling,
       CASE u.field WHEN 'section' THEN {rule('section_current', 'n.known')}
                    ELSE {rule('weather_current', 'n.known')} END AS proposal,
       CAST(n.distance AS INTEGER) AS distance
FROM unresolved u LEFT JOIN nearest n USING (field, value)
"""

EARLY_SURVEY_SECTIONS = f"""
WITH tokens AS (SELECT SurveyID AS survey_id, unnest({_tokens('Units')}) AS token FROM snorkel_surveys_early),
  covered AS (
    SELECT survey_id, {rule('unit_early', 'upper(token)')} AS unit FROM tokens
    UNION SELECT survey_id, unit FROM ({CLEAN_EARLY_OBSERVATIONS}) o),
  recorded AS (SELECT DISTINCT survey_id, lower(section_name) AS name FROM ({CLEAN_EARLY_SURVEYS}) s),
  counted AS (
    SELECT c.survey_id, u.section_name, count(DISTINCT c.unit) AS matched,
           (c.survey_id, lower(u.section_name)) IN (SELECT (survey_id, name) FROM recorded WHERE name IS NOT NULL) AS agrees
    FROM covered c JOIN section_units u ON u.unit = c.unit GROUP BY ALL),
  tied AS (SELECT * FROM counted QUALIFY matched = max(matched) OVER (PARTITION BY survey_id)),
  chosen AS (
    SELECT * FROM tied
    QUALIFY count(*) OVER (PARTITION BY survey_id) = 1
         OR (agrees AND count(*) FILTER (agrees) OVER (PARTITION BY survey_id) = 1))
SELECT s.survey_id, c.section_name,
       (SELECT count(DISTINCT unit) FROM covered WHERE covered.survey_id = s.survey_id) AS units,
       COALESCE(c.matched, 0) AS matched_units, c.agrees
FROM (SELECT DISTINCT SurveyID AS survey_id FROM snorkel_surveys_early) s LEFT JOIN chosen c USING (survey_id)
"""

_PREVIOUS_DOMAINS = ATTRIBUTE_DOMAINS.replace(FISH_OBSERVATIONS, _PREVIOUS_OBSERVATIONS).replace(
    SURVEY_CHARACTERISTICS, SURVEY_CHARACTERISTICS.replace(
        "FROM snorkel_surveys)", "FROM snorkel_surveys WHERE EnteredAt < TIMESTAMP '2023-01-01')"))

METADATA_UPDATES = f"""
SELECT n.table_name, n.column_name, b.bound,
       CASE b.bound WHEN 'minimum' THEN p.min_value ELSE p.max_value END AS previous_value,
       CASE b.bound WHEN 'minimum' THEN n.min_value ELSE n.max_value END AS new_value
FROM ({ATTRIBUTE_DOMAINS}) n JOIN ({_PREVIOUS_DOMAINS}) p USING (table_name, column_name),
     (VALUES ('minimum'), ('maximum')) b(bound)
WHERE n.table_name <> 'locations_lookup' AND previous_value IS DISTINCT FROM new_value
"""
