-- Each person's gifts to other organizations, rolled up.
SELECT constituent_id,
       list_unique(gifts)::BIGINT AS total_ext_gifts,
       list_unique(organizations)::BIGINT AS total_orgs_supported,
       list_max(years) AS most_recent_ext_gift_year,
       list_sum(amounts)::DECIMAL(25, 2) AS total_ext_giving_high,
       list_max(amounts) AS largest_ext_gift,
       list_unique(higher_ed_gifts)::BIGINT AS higher_ed_gift_count,
       list_contains(nonprofit, true)::INT AS has_nonprofit_affiliation,
       (total_orgs_supported >= 5)::INT AS broad_giving_flag,
       (total_ext_gifts >= 10)::INT AS high_frequency_flag,
       (most_recent_ext_gift_year >= 2011 IS TRUE)::INT AS recent_ext_giver_flag
FROM (SELECT constituent_id,
             list(ext_gift_id) AS gifts,
             list(if(org_category = 'Higher Ed', ext_gift_id, NULL)) AS higher_ed_gifts,
             list(organization_name) AS organizations,
             list(gift_year) AS years,
             list(high_gift_amount) AS amounts,
             list(is_nonprofit) AS nonprofit
      FROM external_giving
      GROUP BY ALL)
