-- uses: aligned_minutes
SELECT pair, ts FROM aligned_minutes
