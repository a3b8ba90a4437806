"""Election and newsroom constants."""

GENERAL = "general"
PRIMARY = "primary"
NATION = "US"

# General election date, as used in wire feed file names.
GENERAL_DATE = "2020-11-03"

# Last names of the two major-party presidential candidates in the wire feed.
DEM_NOMINEE = "Tervane"
GOP_NOMINEE = "Okravel"
NOMINEES = (DEM_NOMINEE, GOP_NOMINEE)

# Major-party abbreviations in the state feeds and the wire feed.
STATE_DEM, STATE_GOP = "DFL", "R"
WIRE_DEM, WIRE_GOP = "Dem", "GOP"
WRITE_IN_PARTY = "WI"
NONPARTISAN = "NP"
WRITE_IN = "WRITE-IN"

# Office names in the wire feed.
PRESIDENT = "President"
US_SENATE = "U.S. Senate"
US_HOUSE = "U.S. House"
STATE_SENATE = "State Senate"
STATE_HOUSE = "State House"
NATIONAL_CHAMBERS = (US_SENATE, US_HOUSE)
CHAMBERS = (*NATIONAL_CHAMBERS, STATE_SENATE, STATE_HOUSE)

# Office ids in the state precinct files.
PRESIDENT_OFFICE_ID = "0101"
SENATOR_OFFICE_ID = "0102"

# U.S. Senate seats that are not up for election, by party.
SENATE_HOLDOVERS = {"Dem": 33, "GOP": 30, "Ind": 2}

# State feeds for district races, mapped to the wire feed's office name.
DISTRICT_FEEDS = {
    "us_house": US_HOUSE,
    "state_senate": STATE_SENATE,
    "state_house": STATE_HOUSE,
}

COURT_FEEDS = ("high_court", "district_court")

# Court and local feeds in publication order, mapped to their published office name.
LOCAL_FEEDS = {
    "high_court": "Supreme and Appeals Court",
    "district_court": "District Court",
    "county": "County",
    "local": "Local",
    "school": "School",
}

FEEDS = ("us_senate", *DISTRICT_FEEDS, *LOCAL_FEEDS, "precinct")

HOME_CITY = "Velmora"

# The home city's special school district shares its number with a regular district. They are
# distinguished by name in the lookup table and by a seat name tag in the results.
SPECIAL_DISTRICT_NAME = "VELMORA"
SPECIAL_DISTRICT_TAG = "(SSD #1)"

NEWSROOM_ZONE = "America/Chicago"
