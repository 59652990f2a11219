-- uses: behavior_snapshot
SELECT * FROM behavior_snapshot
