-- uses: delay_backfill
SELECT * FROM delay_backfill
