SELECT biopsy_id, probability, (probability > 0.5)::INTEGER AS prediction
FROM biopsies LEFT JOIN $scored_biopsies USING (biopsy_id)
