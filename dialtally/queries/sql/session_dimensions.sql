-- Each call's clean dimensions.
SELECT session_id, tenant, language, state, region, use_case, campaign
FROM clean_calls
