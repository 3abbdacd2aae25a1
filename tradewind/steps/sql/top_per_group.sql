-- Each year's first partner name.
SELECT * EXCLUDE (place) FROM ${rank_partners} WHERE place = 1
