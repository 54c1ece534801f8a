select * from stage_observations
