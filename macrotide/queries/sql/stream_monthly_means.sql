select * from monthly_resample
