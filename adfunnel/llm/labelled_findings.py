"""Labelled findings for the secret forest, and common words.

Each line of ``FINDINGS`` holds a label (1: a credential, 0: none), a document's
path and a text with one candidate. All values are made up.
"""

FINDINGS = r"""
1 config/prod.env DB_PASSWORD=kettle77drum
1 config/prod.env API_KEY=q8Zr1mVt5Xw2
1 src10 of the river token = "9f3c1b7ae2d04856bb1f6e7c2a90d3e418f57c06" and then
1 src3 le de token = "07be41c9d8a2f6359e10c47b83fa6d25b19e0c7f" eau ou
1 src7 und zu token = "e4a90b6d17c35f82a6de0b94c17f3852da60be19" einheit
1 src2 de los token = "5c81fe02ab946d37e05b8c1f7a2964d3be80f15a" que
1 web/login.py password = "Gr4nite!Fox"
1 web/login.py passwd = 'winterstorm88'
1 web/login.py pwd = "open sesame 9"
1 web/login.py password = 'blue kettle'
1 notes.txt pwd: 'old boat'
1 notes.txt my password: tulip1987
1 notes.txt Password: mango4mango4
1 notes.txt password = purplemonkeydishwasher
1 mail/17 the passphrase: "quietlampgoatriver"
1 mail/18 secret: "velvetanchorpiano"
1 mail/19 secret: "marblecactusviolin"
1 deploy.yaml client_secret: 7Hq-22kLx_9sPw
1 deploy.yaml secret_key_base: 4be1d97c3aa860f2
1 deploy.yaml auth_token: "Zk3v9QpL7tRw1xYb"
1 deploy.yaml registry_password: hunter9hunter
1 deploy.yaml token: 904417
1 phone.txt token = 771234
1 phone.txt pwd = 20481024
1 phone.txt password: 314159
1 curl.sh Authorization: Bearer mF9xQ2vT7sK4pL1z
1 curl.sh Authorization: Basic dXNlcjpodW50ZXI3
1 curl.sh access_key=PLQ7F3MZ9TR2LD8W5XYB
1 app.js const apiKey = "b7d1-44e9-ac02-91fe";
1 app.js accessToken: 'Qm7Lr2Xv8Ns3Tk5W',
1 app.js "private_key": "MIIBVgIBADANBgkq7hkiG9",
1 settings.py SECRET_KEY = 'x!7k@2m#p9$w4&z1'
1 settings.py credentials = "svc-deploy:Ruby7Tiger"
1 settings.py TOKEN = "tk_live_83hf72hd81ks"
1 chat/4 here is the login, password: Soccer#12
1 chat/5 api key = 55aa31c7e09b
1 chat/6 try token = "key7" now
1 chat/6 use token = "abc3" here
1 chat/7 pass token = "pin9" along
1 chat/8 the access key is QX7TR9LMW2ZK4VB8NCYD so rotate it
1 chat/9 leaked credential ZR8QK2MVX7TL5WNB3JHC in the log
1 chat/10 send bearer hJ7kL2mN9pQ4rS6tV8wX with the call
1 chat/11 our api key Kd83nfQ0zLw72mXvB15t was posted
1 chat/12 old secret Wq5Zt8Rk1Vx4Np7Ls2Mb still works
1 readme.md log in with password: Lemon*Tree5
1 readme.md export AUTH_TOKEN=rT6yU8iO0pA2
1 backup.sql password = 'f00tball!' where
1 backup.sql pwd='Sunrise_2031'
1 infra.tf secret = "n3ptun3-0rb1t"
1 infra.tf access_key = "HDK3W8QZP5VNX2RT7MLC"
1 page/2 API_KEY=walrus5walrus5
1 page/3 api_key = pepper8pepper8
0 src10 of the shop 4417203355918802 and then
0 src3 le de la 5093317724106658 eau ou
0 src7 und zu 9920143877510064 einheit
0 src2 paid from account 1000000000000417 today
0 src2 account 1000000000000921 paid
0 src5 card 4929118833520176 was charged
0 src5 call 0049-30-5550-1234-77 for help
0 src6 order 20310417-0000-1188-2 shipped
0 git.log commit 8d1f0a7be35c9264d07ea1b8f3c5926e40d7ab18
0 git.log merge of 3b9e62d05fa1874ce2906bd7f1a3854ec70db962 into main
0 git.log revision 60fa2d8b917ce3450bd8f6a127c9e3540fb81d6e
0 page/7 see item b41c7e90fa8d26350e9b1c74da6f8325c07be914
0 page/7 item 19d0e7c3b5a8f2640cb97e13fa5d8426be01c97f was sold
0 page/8 paid, see item fa2071c8de93b6450a1fc7e85b2d9036e47ba1c5
0 page/8 part e07b5f1c92ad8346c10fe9b7a3582d64f09bc71e fits
0 sums.txt sha256 digest 7c0e91b5da3f8246e1bc07f95a8d3264
0 sums.txt md5 91be4d07ca2f8563e0b7d19c5fa38246 ok
0 sums.txt checksum: d5f08b3c71ea9264b0cf7e1895da3642
0 ids.json "uuid": "3f2b8c1e-77d0-4a95-b6e1-0c9d5a8f7e24"
0 ids.json session 8a1d5e7c-30f9-4b62-97ce-1fb0d4a6e385 closed
0 docs/api.md token: string
0 docs/api.md password: required
0 docs/api.md api_key: optional
0 docs/api.md secret: null
0 docs/api.md auth: none
0 docs/api.md access_token = <your-token>
0 docs/api.md API_KEY=$KEY_FROM_ENV
0 docs/api.md password: ${DB_PASSWORD}
0 docs/api.md token = {{ token }}
0 docs/guide.md password = "enter your password"
0 docs/guide.md password_label = "type the new password again"
0 docs/guide.md secret_name = "billing-service-account"
0 docs/guide.md token_type = "refresh-token"
0 docs/guide.md auth_method: "user-and-password"
0 docs/guide.md password_error = "the password is too short"
0 docs/guide.md credential_file = "config/user/account.json"
0 docs/guide.md password_help = "please enter the password for this account"
0 app.py token = read_token(path)
0 app.py password = getpass()
0 app.py secret = os.environ["SECRET"]
0 app.py api_key = config.get("key")
0 app.py token = parser.next_token()
0 app.py password = input("name")
0 app.py pwd = os.getcwd()
0 app.py auth = request.headers["x"]
0 essay/1 the secret: never give up
0 essay/2 her secret: always listen first
0 essay/3 the secret: work and rest well
0 essay/4 his secret: keep the oven hot
0 essay/5 one secret: start early each day
0 essay/6 our secret: fresh bread every morning
0 files.txt open release/version-2/build-number.html now
0 files.txt see image-file-name-2031-example.png
0 files.txt at static/page/example/item-2.html there
0 files.txt path data/test/sample_file_version_3
0 links.txt visit www/blog/2031/the-best-order-of-work
0 links.txt read news/2031/04/market-report-of-the-week
""".strip().splitlines()

#: Common words that speak for plain text inside a candidate.
COMMON_WORDS = """
about account address after again always answer article back best billing blog book build call change city code config
content count data date default description different document early email enter error every example field file first
form from full good group hand header help here high home host html http image index info input into item just keep key
label large last left level line link list local long look made main make market message method model month more most
much must name need never news next node number object only open option order other page part password path place
please point post power price print product public query read record refresh release report request response rest
result right same sample search second secret section server service session short show side simple site size small
some source start state static status string system table test text than that their them then there these they thing
this time title token type under update user value version very view week well what when where which with word work
world would write year your and for not the too was you
""".split()
