SELECT district_id, med_inc, med_house_val AS actual,
    regr_intercept(med_house_val, med_inc) FILTER (NOT is_test) OVER ()
        + med_inc * regr_slope(med_house_val, med_inc) FILTER (NOT is_test) OVER () AS predicted
FROM $split_districts
QUALIFY is_test
