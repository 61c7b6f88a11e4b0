-- One row per finite feature value.
SELECT * FROM biopsies UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE (biopsy_id, diagnosis)))) WHERE isfinite(amount)
