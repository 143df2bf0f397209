SELECT etl_nr, controlm_o_dt, etl_recorded_gmts FROM etl_batches
