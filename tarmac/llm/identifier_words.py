"""Words and short forms of which paths, web addresses and identifiers are made."""

IDENTIFIER_WORDS = tuple("""
get set add remove delete update create build make find search list item key value name type class object string
number int integer float double bool boolean char byte array map tuple queue stack tree node edge graph table
row column field record index count size length width height depth level min max sum total average first last
next previous start end begin stop open close read write load save store fetch send receive push pull post put
copy move merge split join sort filter group order select insert query result error exception warning message
debug info log logger trace test tests check verify validate parse parser format print show hide view render
draw paint image icon color font text line page document file files folder directory path root home user users
account password login session token auth permission role admin client server service request response handler
manager factory provider builder adapter proxy wrapper helper util utils common core base abstract default
custom simple main module package library lib src source target resources assets static public private local
global shared share system sys kernel driver device memory buffer cache disk network socket port host address
url uri http https html xml json yaml csv sql css api sdk gui ui io id uuid utf ascii unicode encoding charset
language locale country region date time timestamp year month day hour minute second zone event listener
callback thread process task job worker executor scheduler timer lock mutex signal channel stream input output
reader writer config configuration settings options properties property attribute parameter argument variable
constant function method interface implementation extension plugin version release install setup init initialize
register template example examples sample samples data dataset model models train batch layer block label axis
plot chart figure linear vector matrix tensor random distribution usr bin etc var opt tmp doc docs include man
wiki org com net www github blob issues watch video news article blog category product products shop cart review
about contact help support special pages wp content upload uploads x y z a b f is has to from of by on in with
for and or not no new old raw XML HTTP URL JSON API SQL ID IO UI CPU GPU RAM PDF UTF ISO MD SHA RSA AES TCP UDP
IP DNS SSH SSL TLS
""".split())
