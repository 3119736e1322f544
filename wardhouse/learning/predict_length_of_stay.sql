-- open: predicted_days
SELECT admission_key, length_of_stay_days AS actual_days FROM fact_admission WHERE admission_date_key >= 20240301
