-- uses: articles_base
, inferred AS (SELECT url, country, CASE WHEN greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) <= 0 THEN 'Unknown' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'Pakistan' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'India' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'United States' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'United Kingdom' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'China' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'Russia' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'Ukraine' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'Iran' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'Israel' WHEN (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER)) = greatest((CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pakistani') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'islamabad') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'lahore') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'karachi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'peshawar') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'quetta') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'punjab') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'sindh') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kpk') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'balochistan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pti') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'pml-n') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ppp') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'imran khan') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'shehbaz') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bilawal') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'india') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'indian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'delhi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'mumbai') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'modi') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'bjp') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united states') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'america') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'american') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'washington') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'trump') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'biden') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'united kingdom') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'britain') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'british') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'london') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'china') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'chinese') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'beijing') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russia') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'russian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'moscow') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukraine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'ukrainian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'kyiv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iran') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'iranian') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tehran') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israel') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'israeli') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'tel aviv') AS INTEGER)), (CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'gaza') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'hamas') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestine') AS INTEGER) + CAST(contains(lower((coalesce(title, '') || coalesce(title, '') || ' ' || coalesce(description, ''))), 'palestinian') AS INTEGER))) THEN 'Gaza' END AS inferred_country FROM clean)
SELECT url, inferred_country, CASE WHEN inferred_country <> 'Unknown' THEN inferred_country ELSE coalesce(country, 'Unknown') END AS country_for_ml FROM inferred
