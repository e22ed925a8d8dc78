"""DuckDB reference SQL for the split queries."""

from loadloom.plans.shared_sql import CLEAN_CTE, ROW_FOLDS_CTE, TIMED_CTE

HOLDOUT_SPLIT = f"""
WITH {TIMED_CTE}
SELECT reading_id, zone_id, ts,
       if(ts < TIMESTAMP '2015-01-01', 'train', 'test') AS cutoff_in_test,
       if(ts <= TIMESTAMP '2015-01-01', 'train', 'test') AS cutoff_in_train
FROM timed
"""

ALIGN_SPLITS = f"""
WITH {TIMED_CTE},
test AS (SELECT zone_id, ts, mw AS test_set FROM timed WHERE ts > TIMESTAMP '2015-01-01'),
train AS (SELECT zone_id, ts, mw AS training_set FROM timed WHERE ts <= TIMESTAMP '2015-01-01')
SELECT zone_id, ts, test_set, training_set FROM test FULL JOIN train USING (zone_id, ts)
"""

WEEK_SLICE = f"""
WITH {TIMED_CTE}, weeks(week_start) AS (VALUES (DATE '2010-01-01'), (DATE '2018-04-01'))
SELECT reading_id, zone_id, week_start, ts, mw
FROM timed JOIN weeks ON ts > week_start AND ts < week_start + INTERVAL 7 DAY
"""

WALK_FORWARD_FOLDS = f"WITH {CLEAN_CTE}, {ROW_FOLDS_CTE} SELECT fold, reading_id, zone_id, pos, side FROM folds"

FOLD_LAYOUT = f"""
WITH {CLEAN_CTE}, {ROW_FOLDS_CTE},
sides AS (
    SELECT zone_id, fold, side, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM folds GROUP BY ALL)
SELECT zone_id, fold,
       train.n AS n_train, train.first_ts AS first_train_ts, train.last_ts AS last_train_ts,
       test.n AS n_test, test.first_ts AS first_test_ts, test.last_ts AS last_test_ts
FROM sides train JOIN sides test USING (zone_id, fold) WHERE train.side = 'train' AND test.side = 'test'
"""

HOUR_BASED_FOLDS = f"""
WITH {CLEAN_CTE},
in_every_fold AS (SELECT *, unnest(range(5))::INT AS fold FROM clean),
sided AS (
    SELECT *, TIMESTAMP '2018-08-03' - to_hours((5 - fold) * 8760) AS boundary,
           ts <= boundary - INTERVAL 24 HOUR AS trains,
           ts > boundary AND ts <= boundary + INTERVAL 8760 HOUR AS tests
    FROM in_every_fold)
SELECT zone_id, fold, boundary,
       count(*) FILTER (trains) AS n_train,
       count(*) FILTER (NOT trains AND ts <= boundary) AS n_gap,
       count(*) FILTER (tests) AS n_test,
       max(ts) FILTER (trains) AS last_train_ts,
       min(ts) FILTER (tests) AS first_test_ts,
       max(ts) FILTER (tests) AS last_test_ts
FROM sided GROUP BY ALL
"""
