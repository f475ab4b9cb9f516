-- Production types counted as solar by the case-insensitive label match.
SELECT psr_type, generation_type, COALESCE(generation_type ILIKE '%solar%', false) AS is_solar FROM production_types
